SELECT kind, title, url FROM {{requests}}
