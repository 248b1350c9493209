WITH lists AS (SELECT title, categories FROM {{answers}} WHERE kind = 'categories')
SELECT title, generate_subscripts(categories, 1)::INTEGER AS pos, unnest(categories) AS category, 'listed' AS state
FROM lists
UNION ALL
SELECT title, 0, NULL, CASE WHEN categories IS NULL THEN 'unknown' ELSE 'empty' END
FROM lists WHERE coalesce(len(categories), 0) = 0
