WITH lists AS (
    SELECT project, access, dt,
           CASE WHEN status = 200 THEN json_extract(TRY_CAST(body AS JSON), '$.items[0].articles[*]') END AS entries
    FROM top_responses
    QUALIFY row_number() OVER (PARTITION BY project, access, dt ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT project, access, dt, rank::INTEGER AS rank,
       CASE WHEN json_type(entry, '$.article') = 'VARCHAR' THEN entry ->> '$.article' END AS article,
       CASE WHEN json_type(entry, '$.views') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.views' AS BIGINT) END AS views
FROM (SELECT project, access, dt, unnest(entries) AS entry, generate_subscripts(entries, 1) AS rank FROM lists)
