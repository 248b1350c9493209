SELECT title, linking_pages, coalesce(views, 0) AS views
FROM (SELECT target AS title, count(DISTINCT source) AS linking_pages FROM {{links}} GROUP BY target)
LEFT JOIN {{december_views}} USING (title)
ANTI JOIN {{dump_titles}} USING (title)
