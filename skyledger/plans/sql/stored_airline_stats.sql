WITH totals AS (
    SELECT airline, count(*) AS count, sum(departure_delay) AS minutes, count(departure_delay) AS n
    FROM stored_flights
    GROUP BY airline
)
SELECT airline, count, sign(minutes) * ((200 * abs(minutes) + n) // (2 * n)) / 100 AS avg_delay
FROM totals
ORDER BY count DESC, airline NULLS LAST
LIMIT 5
