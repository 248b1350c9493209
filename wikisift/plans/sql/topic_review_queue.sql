WITH subjects AS (
    SELECT title FROM {{listed_titles}} EXCEPT SELECT title FROM topic_reviews WHERE label IS NOT NULL
), scored AS MATERIALIZED {{scores}}
SELECT row_number() OVER (ORDER BY coalesce(views, 0) DESC, title)::INTEGER AS rank, title,
       a.label AS topic, b.label AS runner_up, a.score - b.score AS margin, coalesce(views, 0) AS views
FROM scored a JOIN scored b USING (title) LEFT JOIN {{december_views}} USING (title)
WHERE a.rank = 1 AND b.rank = 2 AND margin < 0.1
ORDER BY 1 LIMIT 100
