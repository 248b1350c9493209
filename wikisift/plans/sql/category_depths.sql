WITH RECURSIVE member AS MATERIALIZED {{members}},
names AS (SELECT category FROM member UNION SELECT 'Category:Everything'),
reached(category, depth, parent) USING KEY (category) AS (
    SELECT 'Category:Everything', 0, NULL::VARCHAR
    UNION ALL
    SELECT title, min(depth) + 1, min(category) FROM reached JOIN member USING (category)
    WHERE title NOT IN (SELECT r.category FROM recurring.reached r) GROUP BY title
)
SELECT category, depth, parent FROM names LEFT JOIN reached USING (category)
