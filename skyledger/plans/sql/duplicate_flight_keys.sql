SELECT flight_date, airline, flight_number, origin_airport,
       count(*) AS row_count, count(DISTINCT f) AS version_count
FROM flights f
WHERE flight_date IS NOT NULL AND airline IS NOT NULL
  AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
