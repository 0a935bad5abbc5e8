SELECT coalesce(distance > 1000, false) AS is_long_haul, count(*) AS count
FROM flights
GROUP BY ALL
