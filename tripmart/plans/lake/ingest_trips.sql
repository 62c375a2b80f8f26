SELECT * EXCLUDE (source_file, load_date, airport_fee) FROM {{first_deliveries}}
