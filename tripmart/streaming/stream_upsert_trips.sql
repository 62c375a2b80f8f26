SELECT event_id, pickup_datetime, tip_amount, total_amount, msg_time AS updated_at
FROM {{parsed_messages}}
WHERE reason IS NULL AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
