WITH checked AS (
    SELECT record_id, chunk,
           CASE WHEN NOT well_formed THEN ['malformed'] ELSE [
               CASE WHEN id IS NULL THEN 'bad_id' END,
               CASE WHEN coalesce(title, '') = '' THEN 'no_title' END,
               CASE WHEN revision_count = 0 THEN 'no_revision' END,
               CASE WHEN revision_count > 1 THEN 'several_revisions' END,
               CASE WHEN revision_count > 0 AND ts IS NULL THEN 'bad_timestamp' END,
               CASE WHEN id IS NOT NULL AND record_id > min(record_id) OVER (PARTITION BY id) THEN 'repeated_id' END,
               CASE WHEN title <> '' AND record_id > min(record_id) OVER (PARTITION BY title) THEN 'repeated_title' END
           ] END AS problems
    FROM {{records}}
)
SELECT * FROM (SELECT record_id, unnest(problems) AS problem, chunk FROM checked) WHERE problem IS NOT NULL
