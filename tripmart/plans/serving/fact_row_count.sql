SELECT count(*) AS row_count FROM {{valid_trips}}
