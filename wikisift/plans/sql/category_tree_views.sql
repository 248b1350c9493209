WITH RECURSIVE member AS MATERIALIZED {{members}},
under(title, category) AS (
    SELECT title, category FROM member
    UNION
    SELECT under.title, member.category FROM under JOIN member ON member.title = under.category
)
SELECT category, count(*) FILTER (title <> category) AS titles,
       coalesce(sum(views) FILTER (title <> category), 0)::BIGINT AS views
FROM under LEFT JOIN {{december_views}} USING (title) GROUP BY category
