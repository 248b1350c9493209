WITH states AS (
    SELECT page_id, title, ts, revid, lead(ts) OVER (PARTITION BY page_id ORDER BY ts, revid) AS until
    FROM (SELECT DISTINCT page_id, title, ts, revid FROM revisions)
), counted AS (
    SELECT title, ts, sum(views) AS views FROM pageviews
    WHERE project = 'simple.pedia' AND dt BETWEEN '2024-12-01' AND '2024-12-31' AND title IS NOT NULL AND views IS NOT NULL
    GROUP BY ALL
), credited AS (
    SELECT page_id, c.title AS viewed, views
    FROM counted c LEFT JOIN states s ON s.title = c.title AND s.ts <= c.ts AND c.ts < coalesce(until, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY c.title, c.ts ORDER BY s.ts DESC, revid DESC) = 1
)
SELECT page_id, title, sum(views)::BIGINT AS views,
       sum(CASE WHEN viewed <> title THEN views ELSE 0 END)::BIGINT AS moved_views
FROM credited LEFT JOIN (SELECT page_id, title FROM states WHERE until IS NULL) USING (page_id)
GROUP BY ALL
