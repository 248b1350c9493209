WITH subjects AS {{members}},
votes AS (SELECT category, topic, pos, count(*) AS members, count(score) AS voters FROM {{topics}} GROUP BY ALL)
SELECT category, sum(members)::BIGINT AS titles, sum(voters)::BIGINT AS scored,
       first(topic ORDER BY voters DESC, pos) FILTER (voters > 0) AS topic,
       max(voters) / nullif(sum(voters), 0) AS purity
FROM votes GROUP BY category
