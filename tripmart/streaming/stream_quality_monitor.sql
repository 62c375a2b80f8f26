SELECT
    CAST(msg_time AS DATE) AS msg_date,
    count(*) AS messages,
    count(*) FILTER (reason = 'unreadable') AS unreadable,
    count(*) FILTER (reason <> 'unreadable') AS rejected,
    count(*) FILTER (trip_duration_min <= 0 OR avg_speed_mph > 100) AS implausible,
    count(*) FILTER (msg_time > trip.dropoff_datetime + INTERVAL 1 HOUR) AS late,
    (unreadable + rejected + implausible) * 20 > messages AS alert
FROM {{parsed_messages}} AS message
LEFT JOIN {{stream_trips}} AS trip USING (msg_partition, msg_offset)
GROUP BY msg_date
