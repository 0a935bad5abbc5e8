WITH departures AS (
    SELECT *,
           CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning'
                WHEN departure_hour BETWEEN 12 AND 17 THEN 'Day'
                WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening'
                ELSE 'Night' END AS day_part
    FROM flights
    WHERE departure_delay IS NOT NULL
)
SELECT grouping(airline, day_of_week, day_part)::INT AS level, airline, day_of_week, day_part,
       count(*) AS flight_count,
       count(*) FILTER (departure_delay > 0) AS delayed_flights,
       avg(departure_delay) AS avg_departure_delay
FROM departures
GROUP BY CUBE (airline, day_of_week, day_part)
HAVING count(*) > 0
