SELECT line_no, title, coalesce(views, 0) AS views FROM title_lines LEFT JOIN {{december_views}} USING (title)
