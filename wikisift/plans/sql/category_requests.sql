SELECT title, url FROM {{requests}} WHERE kind = 'categories'
