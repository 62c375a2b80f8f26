WITH counts AS (
    SELECT pickup_zone_id, pickup_date, count(*) AS pickups FROM {{valid_trips}} GROUP BY ALL
), calendar AS (
    SELECT
        pickup_zone_id,
        CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM (SELECT DISTINCT pickup_zone_id FROM counts)
), judged AS (
    SELECT
        pickup_zone_id,
        pickup_date,
        coalesce(pickups, 0) AS trips,
        avg(coalesce(pickups, 0)) OVER (
            PARTITION BY pickup_zone_id, isodow(pickup_date)
            ORDER BY pickup_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM calendar LEFT JOIN counts USING (pickup_zone_id, pickup_date)
)
SELECT *, if(trips < baseline, 'drop', 'spike') AS direction
FROM judged
WHERE pickup_date >= DATE '2023-01-29' AND baseline >= 3 AND trips NOT BETWEEN baseline / 2 AND baseline * 2
