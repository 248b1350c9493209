SELECT source, trim(replace(regexp_extract(link, '^[^|#]*'), '_', ' '), ' ') AS target
FROM (SELECT title AS source, unnest(regexp_extract_all(text, '\[\[([^\[\]]*)\]\]', 1)) AS link
      FROM {{current_pages}})
WHERE target <> ''
