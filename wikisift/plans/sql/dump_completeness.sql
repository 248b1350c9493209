WITH logged AS (
    SELECT page_id, last(title ORDER BY ts, revid) AS title, max(ts) AS logged_ts
    FROM revisions WHERE ts < TIMESTAMP '2024-12-01' GROUP BY page_id
)
SELECT page_id, title, CASE WHEN id IS NULL THEN 'missing' ELSE 'outdated' END AS gap, logged_ts, dumped_ts
FROM logged LEFT JOIN (SELECT id, max(ts) AS dumped_ts FROM {{pages}} GROUP BY id) ON id = page_id
WHERE (dumped_ts >= logged_ts) IS NOT TRUE
