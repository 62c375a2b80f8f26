WITH latest AS (
    SELECT event_id, msg_partition, msg_offset
    FROM {{parsed_messages}}
    WHERE reason IS NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT
    origin, event_id, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, pickup_borough,
    dropoff_borough, trip_distance, trip_duration_min, fare_amount, tip_amount, total_amount
FROM (
    SELECT 'file' AS origin, * FROM {{fct_trips}}
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM {{stream_trips}} JOIN latest USING (msg_partition, msg_offset)
)
QUALIFY origin = 'file' OR NOT bool_or(origin = 'file') OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id
)
