WITH samples AS (
    SELECT load_date AS sampled, fare_amount FROM {{valid_trips}} WHERE fare_amount IS NOT NULL
), loads AS (
    SELECT
        sampled AS load_date,
        lag(sampled) OVER (ORDER BY sampled) AS previous_load,
        count(*) AS fares,
        lag(count(*)) OVER (ORDER BY sampled) AS previous_fares
    FROM samples
    GROUP BY sampled
), gaps AS (
    SELECT
        loads.*,
        count(*) FILTER (sampled = load_date) OVER up_to / fares
            - count(*) FILTER (sampled = previous_load) OVER up_to / previous_fares AS gap
    FROM loads JOIN samples ON sampled BETWEEN previous_load AND load_date
    WINDOW up_to AS (PARTITION BY load_date ORDER BY fare_amount)
)
SELECT *, distance > 0.03 AND distance > 1.63 * sqrt((fares + previous_fares) / (fares * previous_fares)) AS drifted
FROM (SELECT * EXCLUDE (gap), max(abs(gap)) AS distance FROM gaps GROUP BY ALL)
