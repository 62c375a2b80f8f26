SELECT locationid AS zone_id, zonename AS zone_name, borough, service_zone FROM taxi_zones WHERE zone_id IS NOT NULL
