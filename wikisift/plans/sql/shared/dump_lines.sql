SELECT unnest(regexp_split_to_array(title, '\r\n|\r|\n')) AS title FROM {{pages}}
