SELECT CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN departure_hour BETWEEN 12 AND 17 THEN 'Day'
            WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening'
            ELSE 'Night' END AS day_part,
       count(*) FILTER (departure_delay > 0) AS delayed_flights,
       delayed_flights / count(*) * 100 AS delay_percentage,
       (rank() OVER (ORDER BY delayed_flights DESC))::INT AS count_rank,
       (rank() OVER (ORDER BY delay_percentage DESC))::INT AS percentage_rank,
       (rank() OVER (ORDER BY sum(departure_delay) / count(*) DESC))::INT AS mean_rank
FROM flights
WHERE departure_delay IS NOT NULL
GROUP BY day_part
