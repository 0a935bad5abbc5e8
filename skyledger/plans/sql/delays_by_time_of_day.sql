SELECT CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Утро/Morning'
            WHEN departure_hour BETWEEN 12 AND 17 THEN 'День/Day'
            WHEN departure_hour BETWEEN 18 AND 23 THEN 'Вечер/Evening'
            ELSE 'Ночь/Night' END AS time_of_day,
       avg(departure_delay) AS avg_departure_delay,
       count(*) AS flight_count,
       count(*) FILTER (departure_delay > 0) AS delayed_flights,
       delayed_flights / flight_count * 100 AS delay_percentage
FROM flights
WHERE departure_delay IS NOT NULL
GROUP BY time_of_day
ORDER BY avg_departure_delay DESC, time_of_day
