WITH records AS (
    SELECT
        line_no,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM zone_csv
    WHERE line_no > (SELECT min(line_no) FROM zone_csv)
        AND regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){4}')
)
SELECT
    line_no,
    TRY_CAST(fields[1] AS BIGINT) AS zone_id,
    fields[2] AS borough,
    fields[3] AS zone_name,
    fields[4] AS service_zone
FROM records
WHERE regexp_full_match(fields[1], '[+-]?[0-9]+') AND zone_id IS NOT NULL
