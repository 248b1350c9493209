SELECT title, edits FROM title_lines LEFT JOIN {{title_answers}} USING (title)
