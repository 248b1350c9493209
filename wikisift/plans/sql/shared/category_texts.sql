WITH lists AS (SELECT * FROM {{answers}} WHERE kind = 'categories')
SELECT * FROM {{list_texts}}
