WITH usable AS (
    SELECT * FROM flights
    WHERE cancelled = 0 AND departure_hour BETWEEN 0 AND 23 AND arrival_hour BETWEEN 0 AND 23
      AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
), pairs AS (
    SELECT o.origin_airport AS airport, airline,
           o.departure_hour - i.arrival_hour AS gap,
           o.departure_delay::BIGINT - i.arrival_delay AS minutes_gained
    FROM usable i
    JOIN usable o USING (airline, flight_date)
    WHERE i.destination_airport = o.origin_airport AND o.destination_airport <> i.origin_airport
      AND i.arrival_hour >= i.departure_hour
)
SELECT airport, airline, count(*) AS connections,
       count(*) FILTER (60 * gap + minutes_gained < 30) AS broken_connections
FROM pairs
WHERE gap BETWEEN 1 AND 3
GROUP BY ALL
