SELECT 'live_trips' AS table_name, count(*) AS row_count, count(*) AS messages FROM {{stream_trips}}
UNION ALL
SELECT 'dead_letters', count(*), count(*) FROM {{stream_dead_letters}}
UNION ALL
SELECT 'current_trips', count(*), count(*) FROM {{stream_upsert_trips}}
UNION ALL
SELECT 'zone_demand', count(*), CAST(coalesce(sum(trips), 0) AS BIGINT) FROM {{stream_zone_demand}}
UNION ALL
SELECT 'feed_health', count(*), CAST(coalesce(sum(messages), 0) AS BIGINT) FROM {{stream_quality_monitor}}
