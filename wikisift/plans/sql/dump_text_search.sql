WITH searched AS (
    SELECT title, regexp_extract_all(concat_ws(' ', title, text), '\p{L}+') AS words FROM {{pages}}
    WHERE title <> '' QUALIFY row_number() OVER (PARTITION BY title ORDER BY record_id DESC) = 1
), postings AS (
    SELECT title, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT title, len(words) AS size, lower(unnest(words)) AS word FROM searched)
    GROUP BY title, size, word
), terms AS (
    SELECT DISTINCT article, lower(unnest(regexp_extract_all(article, '\p{L}+'))) AS word FROM {{top_entries}}
    WHERE project = 'en.pedia' AND access = 'all-access' AND dt = '2024-12-01'
), scores AS (
    SELECT article, title,
           sum(ln(((SELECT count(*) FROM searched) + 1) / (n + 0.5))
               * 2.2 * f / (f + 0.3 + 0.9 * size / (SELECT avg(len(words)) FROM searched))) AS score
    FROM terms JOIN postings USING (word) GROUP BY article, title
)
SELECT article, row_number() OVER (PARTITION BY article ORDER BY round(score, 6) DESC, title)::INTEGER AS rank, title, score
FROM scores QUALIFY rank <= 10
