SELECT kind, title,
       CASE WHEN count(response_id) = 0 THEN 'never_sent'
            WHEN bool_or(is_latest AND status = 200) THEN 'bad_body' ELSE 'retry' END AS reason,
       count(response_id) AS attempts, max(fetched_at) AS last_fetched_at
FROM {{requests}} LEFT JOIN {{responses}} USING (kind, title)
GROUP BY kind, title
HAVING count(*) FILTER (good OR (is_latest AND status BETWEEN 400 AND 499 AND status <> 429)) = 0
