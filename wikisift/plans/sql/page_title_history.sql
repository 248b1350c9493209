WITH moves AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (PARTITION BY page_id ORDER BY ts, revid) AS moved FROM {{edits}}
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY page_id ORDER BY ts, revid)::INTEGER AS version FROM moves
)
SELECT page_id, version, title, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY page_id ORDER BY version) AS valid_to, count(*) AS edits
FROM numbered GROUP BY page_id, version, title
