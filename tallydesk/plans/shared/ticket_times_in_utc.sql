timezone('UTC', created) AS created,
timezone('UTC', updated) AS updated,
timezone('UTC', resolved) AS resolved
