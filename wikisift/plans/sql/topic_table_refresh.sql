WITH subjects AS (
    SELECT title, CASE WHEN l.title IS NULL THEN 'added' WHEN d.title IS NULL THEN 'removed' ELSE 'kept' END AS change
    FROM {{listed_titles}} l FULL JOIN {{dump_titles}} d USING (title)
)
SELECT title, change, topic, score FROM {{topics}}
