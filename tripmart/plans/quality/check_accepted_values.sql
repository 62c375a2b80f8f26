WITH trips AS {{valid_trips}}, refused AS (
    SELECT 'vendorid' AS column_name, CAST(vendorid AS VARCHAR) AS bad_value FROM trips WHERE vendorid NOT IN (1, 2)
    UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR) FROM trips WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL SELECT 'ratecodeid', rtrim(rtrim(printf('%.10f', ratecodeid + 0), '0'), '.') FROM trips
        WHERE ratecodeid NOT IN (1, 2, 3, 4, 5, 6)
    UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
SELECT *, count(*) AS trips FROM refused GROUP BY ALL
