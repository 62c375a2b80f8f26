WITH feed AS (
    SELECT
        pickup_date,
        (vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id) AS trip,
        max(total_amount) AS feed_total
    FROM {{stream_trips}}
    GROUP BY ALL
), files AS (
    SELECT
        pickup_date,
        (vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id) AS trip,
        max(total_amount) AS file_total
    FROM {{valid_trips}}
    GROUP BY ALL
)
SELECT
    pickup_date,
    count(feed_total + file_total) AS in_both,
    count(*) FILTER (abs(feed_total - file_total) > 0.005) AS amount_differs,
    count(*) - count(file_total) AS feed_only,
    count(*) - count(feed_total) AS files_only
FROM feed FULL JOIN files USING (pickup_date, trip)
GROUP BY ALL
