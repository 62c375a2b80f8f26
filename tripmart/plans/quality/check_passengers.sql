SELECT source_file, vendor_id, passenger_count
FROM {{ingest_drifted}}
WHERE dropoff_datetime - pickup_datetime IS NOT NULL AND total_amount > 0 AND trip_distance >= 0
    AND passenger_count >= 11
