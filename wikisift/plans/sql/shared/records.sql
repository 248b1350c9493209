-- DuckDB has no XML parser. This reading by patterns suits dumps without comments or CDATA: a
-- record is well-formed if its entities are known and its tags cancel out from the inside.
WITH cut AS (
    SELECT record_id, chunk, xml,
           regexp_replace(xml, '(?s)<revision>.*?</revision>', '', 'g') AS head,
           regexp_extract_all(xml, '(?s)<revision>.*?</revision>|<revision\s*/>') AS revisions,
           regexp_extract(revisions[-1], '(?s)<contributor>.*?</contributor>') AS contributor,
           replace(revisions[-1], contributor, '') AS revision,
           regexp_replace(regexp_replace(xml, '<[^<>]*/>', '', 'g'),
                          '(</?\w+)[^<>]*>[^<]*', '\1>', 'g') AS tags
    FROM dump_records
), raw AS (
    SELECT record_id, chunk, len(revisions) AS revision_count,
           regexp_matches(head, '<redirect[\s/>]') AS is_redirect,
           list_reduce(regexp_extract_all(tags, '<[^<]*'), lambda open, tag:
               CASE WHEN starts_with(tag, '</') AND ends_with(open, replace(tag, '/', ''))
                    THEN left(open, length(open) - length(tag) + 1) ELSE open || tag END) = ''
           AND NOT contains(regexp_replace(xml, '&(lt|gt|amp|quot|apos|#\d+|#x[[:xdigit:]]+);', '', 'g'), '&')
               AS well_formed,
           list_transform(
               [[head, 'id'], [head, 'ns'], [head, 'title'], [revision, 'id'], [revision, 'parentid'],
                [revision, 'timestamp'], [revision, 'comment'], [contributor, 'username'],
                [contributor, 'id'], [revision, 'model'], [revision, 'format'], [revision, 'text'],
                [revision, 'sha1']],
               lambda place: regexp_extract_all(
                   regexp_replace(place[1], '/>', '><', 'g'),
                   '<' || place[2] || '(?:\s[^<>]*)?>([^<]*)', 1)[-1])
           || [regexp_extract_all(head, '<redirect title="([^"]*)"', 1)[-1]] AS escaped
    FROM cut
), decoded AS (
    SELECT *,
           list_transform(escaped, lambda field: array_to_string(list_transform(
               regexp_extract_all(field, '&[#\w]+;|[^&]+'),
               lambda piece: CASE
                   WHEN piece LIKE '&#x%' THEN chr(CAST('0' || piece[3:-2] AS INTEGER))
                   WHEN piece LIKE '&#%' THEN chr(CAST(piece[3:-2] AS INTEGER))
                   WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
                   WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
                   WHEN piece = '&amp;' THEN '&' ELSE piece END), '')) AS all_fields,
           CASE WHEN well_formed THEN all_fields END AS field,
           list_transform(field, lambda text: CASE WHEN regexp_full_match(text, '[+-]?\d+')
                                                   THEN TRY_CAST(text AS BIGINT) END) AS number
    FROM raw
)
SELECT record_id, chunk, well_formed, revision_count, is_redirect,
       number[1] AS id, number[2] AS ns, field[3] AS title, number[4] AS revision_id,
       number[5] AS parentid, field[6] AS "timestamp", field[7] AS comment, field[8] AS username,
       number[9] AS contributor_id, field[10] AS model, field[11] AS format, field[12] AS text,
       field[13] AS sha1, field[14] AS redirect_target,
       CASE WHEN regexp_full_match(field[6], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(field[6], '%Y-%m-%dT%H:%M:%SZ') END AS ts
FROM decoded
