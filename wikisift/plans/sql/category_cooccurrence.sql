WITH sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM {{members}})
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.title = b.title AND a.category < b.category
GROUP BY a.category, b.category, a.size, b.size HAVING shared > 1
