WITH subjects AS (
    SELECT title, last(label ORDER BY reviewed_at, review_id) AS truth
    FROM topic_reviews WHERE label IS NOT NULL GROUP BY title
), judged AS MATERIALIZED {{topics}},
tallies AS (
    SELECT label, (SELECT count(*) FROM judged WHERE truth = label) AS reviewed,
           (SELECT count(*) FROM judged WHERE topic = label) AS predicted,
           (SELECT count(*) FROM judged WHERE topic = label AND truth = label) AS correct
    FROM topic_labels
)
SELECT *, correct / nullif(predicted, 0) AS "precision", correct / nullif(reviewed, 0) AS recall FROM tallies
