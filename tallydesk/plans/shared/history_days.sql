SELECT DATE '2023-08-07' + n::INTEGER AS day FROM range(98) AS offsets(n)
