SELECT replace(article, '_', ' ') AS title, count(DISTINCT dt) AS days, min(rank) AS best_rank,
       coalesce(sum(views), 0)::BIGINT AS views, min(dt) AS first_dt, max(dt) AS last_dt
FROM {{top_entries}}
WHERE project = 'en.pedia' AND access = 'all-access' AND article IS NOT NULL
  AND replace(article, '_', ' ') NOT IN (SELECT replace(d.title, '_', ' ') FROM {{dump_titles}} d)
GROUP BY 1
