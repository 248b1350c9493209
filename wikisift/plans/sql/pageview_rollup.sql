SELECT project, dt, coalesce(access, 'all-access') AS access, coalesce(agent, 'all-agents') AS agent,
       sum(views)::BIGINT AS views, count(DISTINCT title) AS titles
FROM {{counts}} c GROUP BY project, dt, CUBE (c.access, c.agent)
