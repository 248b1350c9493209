SELECT line_no, title FROM title_lines WHERE title <> ''
