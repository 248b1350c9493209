WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY ts, revid) AS place FROM {{edits}})
SELECT e.revid, e.page_id, restored.revid AS restored_revid, e.place - restored.place - 1 AS undone,
       (epoch_us(e.ts) - epoch_us(undone_edit.ts)) // 1000000 AS seconds_live
FROM numbered e
ASOF JOIN numbered restored ON restored.page_id = e.page_id AND restored.sha1 = e.sha1 AND e.place > restored.place
JOIN numbered undone_edit ON undone_edit.page_id = e.page_id AND undone_edit.place = restored.place + 1
WHERE undone > 0
