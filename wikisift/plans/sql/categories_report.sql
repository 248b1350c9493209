SELECT title, coalesce(categories, 'None') AS categories
FROM title_lines LEFT JOIN {{category_texts}} USING (title)
