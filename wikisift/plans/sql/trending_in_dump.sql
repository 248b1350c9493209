SELECT project, access, dt, rank, replace(article, '_', ' ') AS title, views FROM {{top_entries}}
WHERE replace(article, '_', ' ') IN (SELECT replace(d.title, '_', ' ') FROM {{dump_titles}} d)
