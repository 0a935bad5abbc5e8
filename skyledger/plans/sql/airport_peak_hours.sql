WITH scheduled AS (
    SELECT * FROM flights
    WHERE flight_date IS NOT NULL
      AND departure_hour BETWEEN 0 AND 23 AND arrival_hour BETWEEN 0 AND 23
), movements AS (
    SELECT origin_airport AS airport, flight_date AS peak_date, departure_hour AS peak_hour,
           true AS leaves
    FROM scheduled
    UNION ALL
    SELECT destination_airport, flight_date + (arrival_hour < departure_hour)::INT, arrival_hour,
           false
    FROM scheduled
)
SELECT airport, peak_date, peak_hour,
       count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
       (sum(count(*)) OVER (PARTITION BY airport))::BIGINT AS total_movements
FROM movements
WHERE airport IS NOT NULL
GROUP BY airport, peak_date, peak_hour
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, peak_date, peak_hour) = 1
