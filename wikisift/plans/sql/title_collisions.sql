SELECT lower(trim(regexp_replace(title, '[ _]+', ' ', 'g'), ' ')) AS normal_title,
       count(DISTINCT title) AS spellings, count(*) AS pages, min(title) AS first_title, max(title) AS last_title
FROM {{pages}} WHERE title <> ''
GROUP BY normal_title HAVING spellings > 1
