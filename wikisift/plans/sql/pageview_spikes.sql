WITH daily AS (
    SELECT title, dt, sum(views)::BIGINT AS views
    FROM {{counts}} WHERE project = 'simple.pedia' AND agent = 'user' GROUP BY ALL
), judged AS (
    SELECT *, (SELECT coalesce(sum(views), 0) FROM daily p
               WHERE p.title = d.title AND p.dt BETWEEN d.dt - 7 AND d.dt - 1)::BIGINT AS previous_week
    FROM daily d WHERE views >= 50 AND dt >= (SELECT min(dt) + 7 FROM pageviews)
)
SELECT *, 7 * views / nullif(previous_week, 0) AS ratio FROM judged WHERE 7 * views >= 5 * previous_week
