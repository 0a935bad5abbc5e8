WITH cells AS (
    SELECT column_name, value
    FROM flights_text UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), checked AS (
    SELECT *,
           CASE WHEN column_name <> 'flight_date'
                THEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                ELSE regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND value >= '0001' AND try_cast(value AS DATE) IS NOT NULL END AS fits
    FROM cells
), most_lost AS (
    SELECT column_name, value AS top_lost_value, count(*) AS times
    FROM checked WHERE NOT fits GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY times DESC, value) = 1
)
SELECT column_name, count(value) AS value_count, count(*) FILTER (NOT fits) AS lost_count,
       top_lost_value, coalesce(times, 0) AS top_lost_count
FROM (SELECT column_name FROM (DESCRIBE flights_text))
LEFT JOIN checked USING (column_name)
LEFT JOIN most_lost USING (column_name)
WHERE column_name NOT IN ('airline', 'tail_number', 'origin_airport', 'destination_airport',
                          'cancellation_reason')
GROUP BY ALL
