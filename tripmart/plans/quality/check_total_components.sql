WITH gaps AS (
    SELECT
        load_date,
        vendor_id,
        abs(round_even(total_amount * 100, 0) - coalesce(list_sum([
            round_even(if(isnan(charge), NULL, charge) * 100, 0)
            FOR charge IN [
                fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
                airport_fee
            ]
        ]), 0)) AS gap
    FROM {{valid_trips}}
)
SELECT
    load_date,
    vendor_id,
    count(*) AS trips,
    count(*) FILTER (gap > 1) AS mismatched,
    CAST(coalesce(sum(gap) FILTER (gap > 1), 0) AS BIGINT) AS gap_cents
FROM gaps
GROUP BY ALL
