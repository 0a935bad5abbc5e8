WITH RECURSIVE hub AS (
    SELECT origin_airport FROM flights WHERE origin_airport IS NOT NULL
    GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1
), legs AS MATERIALIZED (
    SELECT * FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND flight_date IS NOT NULL
      AND destination_airport IS NOT NULL
      AND departure_hour >= 0 AND arrival_hour BETWEEN departure_hour AND 23
), trips (flight_date, airport, landed) AS (
    SELECT flight_date, destination_airport, arrival_hour FROM legs JOIN hub USING (origin_airport)
    UNION
    SELECT flight_date, destination_airport, arrival_hour
    FROM trips JOIN legs USING (flight_date)
    WHERE origin_airport = airport AND departure_hour > landed
)
SELECT flight_date, airport, min(landed) AS earliest_hour
FROM trips
WHERE airport NOT IN (FROM hub)
GROUP BY ALL
