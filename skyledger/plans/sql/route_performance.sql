SELECT origin_airport, destination_airport,
       (SELECT min(city) FROM airports WHERE iata_code = origin_airport) AS origin_city,
       (SELECT min(city) FROM airports WHERE iata_code = destination_airport) AS destination_city,
       count(*) AS total_flights,
       count(DISTINCT airline) AS airline_count,
       count(*) FILTER (cancelled = 1) / count(*) * 100 AS cancellation_percentage,
       avg((departure_delay::BIGINT + arrival_delay) / 2) AS avg_delay
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
