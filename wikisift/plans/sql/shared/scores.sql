-- Scores the distinct titles of the enclosing query's `subjects`.
WITH words AS (
    SELECT title, lower(unnest(regexp_extract_all(title, '\p{L}+'))) AS token
    FROM (SELECT DISTINCT title FROM subjects)
), vectors AS (
    SELECT title, axis, sum(value::DOUBLE) AS value
    FROM (SELECT title, generate_subscripts(vector, 1) AS axis, unnest(vector) AS value
          FROM words JOIN token_vectors USING (token))
    GROUP BY ALL
), logits AS (
    SELECT title, label, pos, sum(value * weight) AS logit
    FROM vectors JOIN (SELECT label, pos, generate_subscripts(vector, 1) AS axis, unnest(vector)::DOUBLE AS weight
                       FROM topic_labels) USING (axis)
    GROUP BY ALL
), terms AS (
    SELECT *, exp(logit - max(logit) OVER (PARTITION BY title)) AS term FROM logits
)
SELECT title, label, pos, term / sum(term) OVER (PARTITION BY title) AS score,
       row_number() OVER (PARTITION BY title ORDER BY logit DESC, pos)::INTEGER AS rank
FROM terms
