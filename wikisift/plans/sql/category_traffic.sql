SELECT category, count(*) AS titles, count(views) AS titles_with_views, sum(views)::BIGINT AS views,
       count(edits) AS titles_with_edits, sum(edits)::BIGINT AS edits
FROM {{members}} JOIN {{title_answers}} USING (title) GROUP BY category
