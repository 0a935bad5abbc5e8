WITH compared AS (
    SELECT airline, departure_delay,
           (SELECT sum(p.departure_delay) / count(p.departure_delay)
            FROM flights p
            WHERE p.origin_airport = f.origin_airport AND p.flight_date = f.flight_date
              AND p.airline <> f.airline) AS peer_delay
    FROM flights f
    WHERE departure_delay IS NOT NULL
)
SELECT airline, count(*) AS compared_flights,
       avg(departure_delay) AS avg_departure_delay, avg(peer_delay) AS avg_peer_delay,
       count(*) FILTER (departure_delay > peer_delay) AS worse_flights
FROM compared
WHERE peer_delay IS NOT NULL
GROUP BY airline
