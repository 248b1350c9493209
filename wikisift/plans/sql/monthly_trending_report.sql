WITH monthly AS (
    SELECT date_trunc('month', dt)::DATE AS month, title, sum(views)::BIGINT AS views
    FROM {{counts}} WHERE project = 'en.pedia' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY views DESC, title) AS overall_rank FROM monthly
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY overall_rank)::INTEGER AS rank, overall_rank, title, views
FROM ranked WHERE title IN {{dump_titles}} QUALIFY rank <= 100
