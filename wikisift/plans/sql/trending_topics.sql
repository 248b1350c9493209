WITH subjects AS (
    SELECT dt, rank, replace(article, '_', ' ') AS title, views FROM {{top_entries}}
    WHERE project = 'en.pedia' AND access = 'all-access'
      AND replace(article, '_', ' ') IN (SELECT replace(d.title, '_', ' ') FROM {{dump_titles}} d)
)
SELECT dt, topic, count(*) AS entries, coalesce(sum(views), 0)::BIGINT AS views,
       min(rank) AS best_rank, arg_min(title, rank) AS top_title
FROM {{topics}} GROUP BY dt, topic
