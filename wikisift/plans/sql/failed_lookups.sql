SELECT kind, title,
       CASE WHEN fetched_at IS NULL THEN 'never fetched'
            WHEN status IS NULL THEN coalesce(error, 'no reply')
            WHEN status <> 200 THEN 'HTTP ' || status ELSE 'unusable body' END AS reason
FROM (SELECT DISTINCT unnest(['pageviews', 'categories', 'revisions']) AS kind, title FROM title_lines)
LEFT JOIN {{answers}} USING (kind, title)
WHERE views IS NULL AND categories IS NULL AND edits IS NULL
