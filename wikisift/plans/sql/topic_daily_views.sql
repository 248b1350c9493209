WITH subjects AS {{counts}}
SELECT project, dt, topic, sum(views)::BIGINT AS views, count(DISTINCT title) AS titles,
       sum(views) / nullif(sum(sum(views)) OVER (PARTITION BY project, dt), 0) AS share
FROM {{topics}} GROUP BY project, dt, topic
