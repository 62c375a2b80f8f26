-- One row per message, with those fields of its payload that have the right JSON type.
WITH documents AS (
    SELECT DISTINCT
        msg_partition, msg_offset, msg_time, payload,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', CAST(payload AS JSON), NULL) END AS body
    FROM trip_messages
), typed AS (
    SELECT
        *,
        [
            if(json_type(field) = 'VARCHAR', field ->> '$', NULL)
            FOR field IN json_extract(body, ['event_id', 'pickup_datetime', 'dropoff_datetime'])
        ] AS texts,
        [
            if(json_type(field) IN ('BIGINT', 'UBIGINT'), TRY_CAST(field AS BIGINT), NULL)
            FOR field IN json_extract(
                body, ['vendor_id', 'passenger_count', 'payment_type', 'pu_location_id', 'do_location_id']
            )
        ] AS integers,
        [
            if(json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(field AS DOUBLE), NULL)
            FOR field IN json_extract(body, ['trip_distance', 'fare_amount', 'tip_amount', 'total_amount'])
        ] AS numbers
    FROM documents
), timed AS (
    SELECT
        *,
        [
            if(strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text, TRY_CAST(text AS TIMESTAMP), NULL)
            FOR text IN texts[2:3]
        ] AS times
    FROM typed
)
SELECT
    msg_partition, msg_offset, msg_time, payload,
    texts[1] AS event_id,
    times[1] AS pickup_datetime,
    times[2] AS dropoff_datetime,
    TRY_CAST(integers[1] AS INTEGER) AS vendor_id,
    TRY_CAST(integers[2] AS INTEGER) AS passenger_count,
    TRY_CAST(integers[3] AS INTEGER) AS payment_type,
    coalesce(integers[4], 0) AS pickup_zone_id,
    coalesce(integers[5], 0) AS dropoff_zone_id,
    numbers[1] AS trip_distance,
    numbers[2] AS fare_amount,
    numbers[3] AS tip_amount,
    numbers[4] AS total_amount,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
        WHEN coalesce(total_amount, 0) <= 0 THEN 'bad_total'
        WHEN coalesce(trip_distance, -1) < 0 THEN 'bad_distance'
    END AS reason
FROM timed
