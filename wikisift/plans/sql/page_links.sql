SELECT source, target, count(*) AS links, target IN {{dump_titles}} AS target_exists
FROM {{links}} GROUP BY source, target
