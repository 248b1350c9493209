SELECT project, access, dt,
       concat_ws('/', 'https://metrics.example/pageviews/top', project, access, strftime(dt, '%Y/%m/%d')) AS url,
       EXISTS (SELECT 1 FROM top_responses r
               WHERE r.status = 200 AND r.project = d.project AND r.access = d.access AND r.dt = d.dt) AS fetched
FROM (SELECT project, access, dt FROM pageviews UNION SELECT project, 'all-access', dt FROM pageviews) d
