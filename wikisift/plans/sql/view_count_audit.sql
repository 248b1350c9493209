SELECT title, a.views AS reported, coalesce(d.views, 0) AS counted, reported - counted AS difference
FROM {{answers}} a LEFT JOIN {{december_views}} d USING (title)
WHERE a.views IS NOT NULL
