SELECT msg_partition, msg_offset, msg_time, payload, reason FROM {{parsed_messages}} WHERE reason IS NOT NULL
