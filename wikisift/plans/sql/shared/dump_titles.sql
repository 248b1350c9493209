SELECT DISTINCT title FROM {{pages}} WHERE title <> ''
