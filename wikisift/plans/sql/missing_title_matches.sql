WITH known AS MATERIALIZED {{dump_titles}},
missing AS (
    SELECT title, coalesce(sum(views), 0)::BIGINT AS views FROM pageviews
    WHERE title <> '' AND title NOT IN (SELECT title FROM known) GROUP BY title
), cuts AS (
    SELECT title, place, left(title, place) || substr(title, place + 2) AS rest
    FROM (SELECT title, unnest(range(length(title))) AS place
          FROM (SELECT title FROM known UNION ALL SELECT title FROM missing))
), near AS (
    SELECT a.title, b.title AS other FROM cuts a JOIN cuts b USING (place, rest)
    UNION SELECT title, rest FROM cuts
    UNION SELECT rest, title FROM cuts
)
SELECT title, min(other) AS suggestion, count(*) AS candidates, views
FROM missing JOIN near USING (title) WHERE other IN (SELECT title FROM known) GROUP BY title, views
