SELECT DISTINCT src, dst FROM {{reported_links}} WHERE src <> dst
