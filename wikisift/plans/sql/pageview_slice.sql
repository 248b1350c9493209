SELECT project, access, agent, title, dt, views FROM pageviews
WHERE project = 'simple.pedia' AND access = 'mobile-web' AND dt BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
