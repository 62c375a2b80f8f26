SELECT event_id, count(*) AS messages
FROM {{parsed_messages}}
WHERE event_id IS NOT NULL
GROUP BY ALL
HAVING messages > 1
