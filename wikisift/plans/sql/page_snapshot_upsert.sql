SELECT page_id, title, revid, ts, source
FROM (SELECT id AS page_id, title, revision_id AS revid, ts, 'dump' AS source, record_id
      FROM {{pages}} WHERE id IS NOT NULL
      UNION ALL
      SELECT page_id, title, revid, ts, 'log', NULL FROM revisions WHERE ts >= TIMESTAMP '2024-12-01')
QUALIFY row_number() OVER (PARTITION BY page_id
                           ORDER BY ts DESC NULLS LAST, revid DESC NULLS LAST, source, record_id DESC) = 1
