WITH orphans AS (
    SELECT 'airline' AS column_name, f.airline AS code, flight_date
    FROM flights f ANTI JOIN airlines ON f.airline = iata_code
    UNION ALL
    SELECT 'origin_airport', origin_airport, flight_date
    FROM flights ANTI JOIN airports ON origin_airport = iata_code
    UNION ALL
    SELECT 'destination_airport', destination_airport, flight_date
    FROM flights ANTI JOIN airports ON destination_airport = iata_code
)
SELECT column_name, code, count(*) AS flight_count,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM orphans
WHERE code IS NOT NULL
GROUP BY ALL
