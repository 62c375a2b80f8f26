SELECT * FROM {{delivered_rows}} WHERE is_valid
