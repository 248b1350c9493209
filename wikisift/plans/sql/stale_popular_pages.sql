SELECT row_number() OVER (ORDER BY views DESC, title)::INTEGER AS rank, title, last_edit, views
FROM (SELECT title, max(ts) AS last_edit FROM {{pages}} WHERE title <> '' GROUP BY title)
JOIN {{december_views}} USING (title)
WHERE last_edit < TIMESTAMP '2023-12-01' AND views > 0
QUALIFY rank <= 100
