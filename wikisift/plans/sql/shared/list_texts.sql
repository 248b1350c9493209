-- Renders the categories of the enclosing query's `lists`.
SELECT title,
       coalesce('[' || array_to_string(list_transform(categories, lambda name:
           CASE WHEN contains(name, '''') AND NOT contains(name, '"')
                THEN '"' || replace(name, '\', '\\') || '"'
                ELSE '''' || replace(replace(name, '\', '\\'), '''', '\''') || '''' END), ', ') || ']',
           'None') AS categories
FROM lists
