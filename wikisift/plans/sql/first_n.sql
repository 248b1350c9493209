SELECT record_id, id, title, "timestamp" FROM {{pages}} ORDER BY record_id LIMIT 10
