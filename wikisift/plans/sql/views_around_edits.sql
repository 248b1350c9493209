WITH edited AS (
    SELECT title, ts::DATE AS dt, count(*) AS edits FROM {{edits}}
    WHERE ts::DATE BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT e.title, e.dt, e.edits,
       coalesce(sum(views) FILTER (v.dt < e.dt), 0)::BIGINT AS views_before,
       coalesce(sum(views) FILTER (v.dt = e.dt), 0)::BIGINT AS views_on_day,
       coalesce(sum(views) FILTER (v.dt > e.dt), 0)::BIGINT AS views_after
FROM edited e LEFT JOIN (SELECT * FROM pageviews WHERE project = 'simple.pedia') v
  ON v.title = e.title AND v.dt BETWEEN e.dt - 7 AND e.dt + 7
GROUP BY e.title, e.dt, e.edits
