WITH subjects AS {{listed_titles}}
SELECT title, label, score, rank
FROM (SELECT title, unnest((SELECT list(label) FROM topic_labels)) AS label FROM subjects)
LEFT JOIN {{scores}} USING (title, label)
