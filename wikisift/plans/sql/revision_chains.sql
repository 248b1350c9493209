WITH RECURSIVE edit AS MATERIALIZED {{edits}},
chain(root_revid, page_id, complete, revid, steps) AS (
    SELECT revid, page_id, parentid IS NULL, revid, 0::BIGINT FROM edit
    WHERE parentid IS NULL OR parentid NOT IN (SELECT revid FROM edit)
    UNION ALL
    SELECT root_revid, chain.page_id, complete, edit.revid, steps + 1 FROM chain JOIN edit ON edit.parentid = chain.revid
)
SELECT root_revid, page_id, count(*) AS edits, max(steps) AS depth, complete FROM chain GROUP BY ALL
