SELECT title, categories FROM {{category_texts}}
