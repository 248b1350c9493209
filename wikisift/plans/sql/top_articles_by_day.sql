SELECT project, dt, row_number() OVER (PARTITION BY project, dt ORDER BY sum(views) DESC, title)::INTEGER AS rank,
       title, sum(views)::BIGINT AS views
FROM {{counts}} GROUP BY project, dt, title QUALIFY rank <= 100
