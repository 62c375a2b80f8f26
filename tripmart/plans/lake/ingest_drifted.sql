SELECT * FROM {{first_deliveries}}
UNION ALL BY NAME
SELECT * EXCLUDE (is_latest) FROM {{reissued_rows}}
