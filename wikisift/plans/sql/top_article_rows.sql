SELECT project, access, dt, rank, article, views FROM {{top_entries}}
