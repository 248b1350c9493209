SELECT DISTINCT title FROM title_lines WHERE title <> ''
