SELECT *, CASE WHEN reported < logged THEN 'under' WHEN reported > logged THEN 'over' ELSE 'equal' END AS verdict
FROM (SELECT title, edits AS reported,
             (SELECT count(DISTINCT revid) FROM revisions r WHERE r.title = a.title AND r.ts < a.fetched_at) AS logged,
             capped
      FROM {{answers}} a WHERE edits IS NOT NULL)
