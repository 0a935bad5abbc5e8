SELECT DISTINCT airline, flight_date,
       count(*) OVER same_day AS flight_count,
       avg((departure_delay::BIGINT + arrival_delay) / 2) OVER same_day AS avg_delay,
       count(*) OVER seven_days AS week_flight_count,
       avg((departure_delay::BIGINT + arrival_delay) / 2) OVER seven_days AS week_avg_delay
FROM flights
WHERE flight_date IS NOT NULL AND airline IS NOT NULL
  AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
WINDOW same_day AS (PARTITION BY airline, flight_date),
       seven_days AS (PARTITION BY airline ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
