SELECT line_no, title, views, len(categories)::INTEGER AS category_count, edits
FROM title_lines LEFT JOIN {{title_answers}} USING (title)
