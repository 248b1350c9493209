WITH monthly AS (
    SELECT title, date_trunc('month', dt)::DATE AS month, sum(views)::BIGINT AS views
    FROM {{counts}} WHERE project = 'simple.pedia' GROUP BY ALL
)
SELECT m.title, m.month, m.views, coalesce(p.views, 0) AS previous_views,
       (m.views - p.views) / nullif(p.views, 0) AS growth
FROM monthly m LEFT JOIN monthly p ON p.title = m.title AND p.month = m.month - INTERVAL 1 MONTH
