SELECT * FROM {{pages}}
WHERE title <> ''
QUALIFY row_number() OVER (PARTITION BY title ORDER BY record_id DESC) = 1
