SELECT id, title, "timestamp" FROM {{pages}}
