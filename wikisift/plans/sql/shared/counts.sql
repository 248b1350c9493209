SELECT * FROM pageviews WHERE title IS NOT NULL AND views IS NOT NULL
