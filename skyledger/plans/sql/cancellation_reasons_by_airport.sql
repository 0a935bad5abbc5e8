SELECT origin_airport,
       (SELECT min(airport) FROM airports WHERE iata_code = origin_airport) AS airport_name,
       count(*) AS cancelled_flights,
       count(*) FILTER (cancellation_reason = 'A') AS by_airline,
       count(*) FILTER (cancellation_reason = 'B') AS by_weather,
       count(*) FILTER (cancellation_reason = 'C') AS by_air_system,
       count(*) FILTER (cancellation_reason = 'D') AS by_security,
       count(*) FILTER ((cancellation_reason IN ('A', 'B', 'C', 'D')) IS NOT TRUE) AS by_unknown
FROM flights
WHERE cancelled = 1
GROUP BY origin_airport
