SELECT origin_airport,
       (SELECT min(airport) FROM airports WHERE iata_code = origin_airport) AS airport_name,
       count(*) AS total_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       cancelled_flights / total_flights * 100 AS cancellation_percentage
FROM flights
GROUP BY origin_airport
