WITH subjects AS {{listed_titles}}
SELECT title, topic, score FROM {{topics}}
