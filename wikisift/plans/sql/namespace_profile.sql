SELECT ns, model, count(*) AS pages, count(*) FILTER (is_redirect) AS redirects,
       count(*) FILTER (size = 0) AS empty_pages, sum(size)::BIGINT AS text_bytes, max(size) AS max_text_bytes
FROM (SELECT *, coalesce(strlen(text), 0) AS size FROM {{pages}})
GROUP BY ns, model
