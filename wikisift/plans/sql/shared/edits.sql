SELECT DISTINCT * FROM revisions
