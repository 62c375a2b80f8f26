-- The lake once the latest copy of every reissued file has taken the place of the first.
SELECT * FROM {{first_deliveries}} WHERE source_file NOT IN (SELECT source_file FROM reissued_trips)
UNION ALL BY NAME
SELECT * FROM {{reissued_rows}} WHERE is_latest
