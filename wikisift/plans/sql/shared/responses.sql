SELECT *,
       CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON) END AS document,
       document IS NOT NULL AND (document ->> '$.error') IS NULL AS good,
       row_number() OVER (PARTITION BY kind, title ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_latest
FROM title_responses
