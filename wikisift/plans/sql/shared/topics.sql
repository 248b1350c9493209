-- The rows of the enclosing query's `subjects`, each with its topic.
SELECT subjects.*, coalesce(best.label, 'uncategorized') AS topic, best.pos, best.score,
       coalesce(best.label || ' (' || printf('%.2f', best.score) || ')', 'uncategorized') AS labelled
FROM subjects LEFT JOIN (SELECT * FROM {{scores}} WHERE rank = 1) best USING (title)
