SELECT title FROM {{pages}}
