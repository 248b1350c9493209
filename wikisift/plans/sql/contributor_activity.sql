WITH changes AS (
    SELECT e.*, e.contributor.id AS contributor_id,
           coalesce(e.text_bytes - CASE WHEN e.parentid IS NULL THEN 0 ELSE p.text_bytes END, 0) AS change
    FROM {{edits}} e LEFT JOIN {{edits}} p ON p.revid = e.parentid
)
SELECT contributor_id, last(contributor.username ORDER BY ts, revid) AS username, count(*) AS edits,
       count(DISTINCT page_id) AS pages, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(greatest(change, 0))::BIGINT AS bytes_added, sum(greatest(-change, 0))::BIGINT AS bytes_removed
FROM changes WHERE contributor_id IS NOT NULL GROUP BY contributor_id
