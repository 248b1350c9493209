SELECT category, row_number() OVER (PARTITION BY category ORDER BY views DESC, title)::INTEGER AS rank,
       title, views, views / nullif(sum(views) OVER (PARTITION BY category), 0) AS share
FROM (SELECT category, title, coalesce(views, 0) AS views FROM {{members}} LEFT JOIN {{december_views}} USING (title))
QUALIFY rank <= 3
