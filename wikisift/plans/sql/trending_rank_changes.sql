WITH today AS (
    SELECT dt, article, min(rank) AS rank FROM {{top_entries}}
    WHERE project = 'en.pedia' AND access = 'all-access' AND article IS NOT NULL GROUP BY ALL
), yesterday AS (
    SELECT dt + 1 AS dt, article, rank AS previous_rank FROM today
)
SELECT dt, article, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS move
FROM today FULL JOIN yesterday USING (dt, article)
WHERE dt IN (SELECT t.dt FROM today t INTERSECT SELECT y.dt FROM yesterday y)
