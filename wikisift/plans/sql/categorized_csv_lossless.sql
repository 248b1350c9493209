WITH subjects AS (SELECT title FROM title_lines WHERE title <> '')
SELECT title, topic, printf('%.2f', score)::DOUBLE AS score FROM {{topics}}
