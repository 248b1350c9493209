WITH subjects AS {{listed_titles}}
SELECT title, labelled AS category FROM {{topics}}
