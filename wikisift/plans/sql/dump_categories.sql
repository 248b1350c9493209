WITH lists AS (
    SELECT title,
           [trim(replace(regexp_extract(link, '^[^|#]*'), '_', ' '), ' ')
            FOR link IN regexp_extract_all(coalesce(text, ''), '\[\[([^\[\]]*)\]\]', 1)] AS targets,
           list_filter(targets, lambda target, place:
               starts_with(target, 'Category:') AND place = list_position(targets, target)) AS categories
    FROM {{current_pages}}
)
SELECT title, categories FROM {{list_texts}}
