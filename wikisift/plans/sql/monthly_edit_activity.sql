WITH dated AS (
    SELECT *, date_trunc('month', ts)::DATE AS month,
           ts = min(ts) OVER (PARTITION BY contributor.id) AS is_debut
    FROM {{edits}}
)
SELECT month, count(*) AS edits, count(DISTINCT page_id) AS pages,
       count(DISTINCT page_id) FILTER (parentid IS NULL) AS new_pages,
       count(DISTINCT contributor.id) AS editors, count(DISTINCT contributor.id) FILTER (is_debut) AS new_editors,
       count(*) - count(contributor.id) AS unnamed_edits, sum(count(*)) OVER (ORDER BY month)::BIGINT AS total_edits
FROM dated GROUP BY month
