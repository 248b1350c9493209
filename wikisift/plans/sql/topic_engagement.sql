WITH subjects AS (
    SELECT title, coalesce(views, 0) AS views,
           (SELECT count(DISTINCT revid) FROM revisions r WHERE r.title = l.title) AS edits
    FROM {{listed_titles}} l LEFT JOIN {{december_views}} USING (title)
)
SELECT topic, count(*) AS titles, median(views)::DOUBLE AS median_views, median(edits)::DOUBLE AS median_edits,
       CASE WHEN min(views) < max(views) AND min(edits) < max(edits) THEN round(corr(views, edits), 6) END AS correlation
FROM {{topics}} GROUP BY topic
