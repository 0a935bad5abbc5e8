WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND flight_date >= '0001' THEN try_cast(flight_date AS DATE) END AS day,
           coalesce(*COLUMNS(*)) AS any_text,
           row_number() OVER (PARTITION BY t) AS copy_no
    FROM flights_text t
)
SELECT date_trunc('month', day)::DATE AS flight_month,
       CASE WHEN any_text IS NULL THEN 'empty'
            WHEN day IS NULL THEN 'bad_date'
            WHEN airline IS NULL OR origin_airport IS NULL OR destination_airport IS NULL
                THEN 'missing_code'
            WHEN copy_no > 1 THEN 'repeat'
            ELSE 'published' END AS outcome,
       count(*) AS row_count,
       count(*) FILTER (
           regexp_full_match(distance, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND try_cast(distance AS DOUBLE) > 1000) AS long_haul_rows
FROM dated
GROUP BY ALL
