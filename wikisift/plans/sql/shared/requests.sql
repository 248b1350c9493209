SELECT kind, title,
       CASE kind
           WHEN 'pageviews' THEN 'https://metrics.example/pageviews/per-article/simple.pedia/all-access/all-agents/'
                                 || url_encode(title) || '/monthly/20241201/20241231'
           ELSE 'https://en.pedia.example/w/api.php?action=query&format=json&prop=' || kind || '&titles='
                || replace(url_encode(title), '%20', '+')
                || CASE kind WHEN 'categories' THEN '&cllimit=max' ELSE '&rvlimit=max' END
       END AS url
FROM (SELECT unnest(['pageviews', 'categories', 'revisions']) AS kind, title FROM {{listed_titles}})
