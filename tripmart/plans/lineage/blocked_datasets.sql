WITH failing AS (
    SELECT DISTINCT model_name
    FROM test_log
    QUALIFY status = 'fail' AND run_at = max(run_at) OVER (PARTITION BY model_name, test_name)
), causes AS (
    SELECT model_name AS dataset, model_name AS cause, 0 AS hops FROM failing
    UNION ALL
    SELECT dataset, upstream, hops FROM {{upstream_lineage}} WHERE upstream IN (FROM failing)
)
SELECT dataset, if(hops = 0, 'failed', 'blocked') AS status, cause, hops
FROM causes
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY hops, cause) = 1
