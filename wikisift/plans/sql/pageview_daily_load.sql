SELECT project, access, agent, title, dt, sum(views)::BIGINT AS views
FROM pageviews WHERE title <> '' AND views >= 0 GROUP BY ALL
