SELECT CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN departure_hour BETWEEN 12 AND 17 THEN 'Day'
            WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening'
            ELSE 'Night' END AS day_part,
       count(*) AS count
FROM flights
GROUP BY ALL
ORDER BY day_part
