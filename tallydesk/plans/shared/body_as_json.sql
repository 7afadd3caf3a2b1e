(CASE WHEN json_valid(body) THEN body END)::JSON
