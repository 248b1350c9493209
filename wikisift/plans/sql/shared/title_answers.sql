SELECT title, any_value(views) AS views, any_value(categories) AS categories, any_value(edits) AS edits
FROM {{answers}} GROUP BY title
