WITH subjects AS (SELECT * FROM title_lines WHERE title <> '')
SELECT line_no, title, labelled AS category FROM {{topics}} WHERE score IS NULL
