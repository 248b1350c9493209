SELECT title, coalesce(views, 0) AS views
FROM {{dump_titles}} LEFT JOIN {{december_views}} USING (title)
WHERE title NOT IN (SELECT target FROM {{links}} WHERE source <> target)
