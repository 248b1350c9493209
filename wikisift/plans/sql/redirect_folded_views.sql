WITH arriving AS (
    SELECT final_title AS title, count(*) AS sources, sum(views) AS total
    FROM {{redirect_ends}} LEFT JOIN {{december_views}} USING (title) GROUP BY final_title
)
SELECT title, coalesce(own.views, 0) AS own_views, coalesce(sources, 0) AS redirects,
       coalesce(total, 0)::BIGINT AS redirect_views, own_views + redirect_views AS views
FROM {{current_pages}} LEFT JOIN {{december_views}} own USING (title) LEFT JOIN arriving USING (title)
WHERE redirect_target IS NULL
