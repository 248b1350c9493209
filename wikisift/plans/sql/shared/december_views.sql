SELECT title, sum(views)::BIGINT AS views FROM {{counts}}
WHERE project = 'simple.pedia' AND dt BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY title
