WITH RECURSIVE page AS MATERIALIZED (SELECT title, redirect_target FROM {{current_pages}}),
walk(title, place, visited) AS (
    SELECT title, redirect_target, [title] FROM page WHERE redirect_target IS NOT NULL
    UNION ALL
    SELECT walk.title, page.redirect_target, list_append(visited, place)
    FROM walk JOIN page ON page.title = place
    WHERE page.redirect_target IS NOT NULL AND NOT list_contains(visited, place)
), last AS (
    SELECT title, arg_max(place, len(visited)) AS place, max(len(visited)) AS steps FROM walk GROUP BY title
)
SELECT last.title,
       CASE WHEN page.title IS NULL THEN 'broken'
            WHEN redirect_target IS NULL THEN 'resolved' ELSE 'loop' END AS state,
       CASE WHEN state <> 'loop' THEN place END AS final_title,
       CASE WHEN state <> 'loop' THEN steps::INTEGER END AS hops
FROM last LEFT JOIN page ON page.title = place
