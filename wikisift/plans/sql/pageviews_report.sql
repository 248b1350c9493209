SELECT title, views FROM title_lines LEFT JOIN {{title_answers}} USING (title)
