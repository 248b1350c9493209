SELECT DISTINCT title, unnest(categories) AS category FROM {{answers}}
