SELECT
    load_date,
    vendor_id,
    count(*) AS raw_rows,
    count(*) FILTER (is_valid) AS valid_trips,
    count(*) FILTER (is_valid AND passenger_count >= 11) AS too_many_passengers,
    count(*) FILTER (is_valid AND is_implausible) AS implausible,
    count(*) FILTER (is_valid AND is_impossible) AS impossible,
    count(*) FILTER (is_valid AND trip_distance > 200) AS distance_out_of_range,
    count(*) FILTER (is_valid AND trip_duration_min NOT BETWEEN 0 AND 500) AS duration_out_of_range,
    100 * count(*) FILTER (
        is_valid AND coalesce(passenger_count, 0) < 11 AND NOT is_implausible
        AND trip_distance <= 200 AND trip_duration_min <= 500
    ) / count(*) AS clean_pct
FROM {{delivered_rows}}
GROUP BY ALL
