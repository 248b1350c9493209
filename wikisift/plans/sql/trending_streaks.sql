SELECT project, access, article, min(dt) AS start_dt, max(dt) AS end_dt,
       count(DISTINCT dt)::INTEGER AS days, min(rank) AS best_rank
FROM (SELECT *, dt - dense_rank() OVER (PARTITION BY project, access, article ORDER BY dt)::INTEGER AS run
      FROM {{top_entries}} WHERE article IS NOT NULL)
GROUP BY project, access, article, run
