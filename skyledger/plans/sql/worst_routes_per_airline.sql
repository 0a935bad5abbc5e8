WITH routes AS (
    SELECT airline, origin_airport, destination_airport, count(*) AS flight_count,
           avg((departure_delay::BIGINT + arrival_delay) / 2) AS avg_delay
    FROM flights
    WHERE airline IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT airline,
       (row_number() OVER worst_first)::INT AS position,
       origin_airport, destination_airport, flight_count, avg_delay
FROM routes
WINDOW worst_first AS (PARTITION BY airline
                       ORDER BY avg_delay DESC, origin_airport, destination_airport)
QUALIFY position <= 5
