SELECT line_no, title, (SELECT count(DISTINCT revid) FROM revisions r WHERE r.title = l.title) AS edits
FROM title_lines l
