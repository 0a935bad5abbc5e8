WITH ranked AS (
    SELECT date_trunc('month', flight_date)::DATE AS flight_month, airline,
           count(*) AS flight_count,
           avg((departure_delay::BIGINT + arrival_delay) / 2) AS avg_delay,
           (rank() OVER (PARTITION BY flight_month ORDER BY avg_delay DESC))::INT AS delay_rank
    FROM flights
    WHERE flight_date IS NOT NULL AND airline IS NOT NULL
      AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY flight_month, airline
)
SELECT later.*, earlier.delay_rank AS previous_rank
FROM ranked later
LEFT JOIN ranked earlier
       ON earlier.airline = later.airline
      AND earlier.flight_month + INTERVAL 1 MONTH = later.flight_month
