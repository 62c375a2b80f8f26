SELECT
    msg_partition,
    lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing,
    msg_time AS resumed_at
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_time FROM trip_messages)
QUALIFY missing > 0
