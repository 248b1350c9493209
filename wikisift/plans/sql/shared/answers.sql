WITH parts AS (
    SELECT *,
           list_transform(json_extract(document, '$.items[*]'), lambda item:
               CASE WHEN json_type(item, '$.views') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(item ->> '$.views' AS BIGINT) END) AS counts,
           list_filter(json_extract(document, '$.query.pages.*'), lambda entry: json_type(entry) = 'OBJECT') AS entries,
           list_filter(entries, lambda entry: json_type(entry, '$.categories') = 'ARRAY')[-1] AS listing
    FROM {{responses}} WHERE is_latest
)
SELECT kind, title, fetched_at, status, error, (document ->> '$.continue') IS NOT NULL AS capped,
       CASE WHEN kind = 'pageviews' AND json_type(document, '$.items') = 'ARRAY' AND list_count(counts) = len(counts)
            THEN TRY_CAST(coalesce(list_sum(counts), 0) AS BIGINT) END AS views,
       CASE WHEN kind = 'categories' AND document IS NOT NULL
            THEN coalesce([name ->> '$' FOR name IN json_extract(listing, '$.categories[*].title')
                           IF json_type(name) = 'VARCHAR'], []) END AS categories,
       CASE WHEN kind = 'revisions' AND len(entries) > 0
            THEN coalesce(json_array_length(entries[1], '$.revisions'), 0)::BIGINT END AS edits
FROM parts
