SELECT kind, title, response_id, fetched_at, status, body, good,
       count(*) OVER (PARTITION BY kind, title) AS attempts
FROM {{responses}}
QUALIFY row_number() OVER (PARTITION BY kind, title ORDER BY good DESC, fetched_at DESC, response_id DESC) = 1
