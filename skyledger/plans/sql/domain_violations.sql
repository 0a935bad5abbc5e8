SELECT 'cancellation_reason' AS column_name, count(cancellation_reason) AS checked_rows,
       count(*) FILTER (cancellation_reason NOT IN ('A', 'B', 'C', 'D')) AS violations
FROM flights
UNION ALL
SELECT 'diverted' AS column_name, count(diverted) AS checked_rows,
       count(*) FILTER (diverted NOT IN (0, 1)) AS violations
FROM flights
UNION ALL
SELECT 'cancelled' AS column_name, count(cancelled) AS checked_rows,
       count(*) FILTER (cancelled NOT IN (0, 1)) AS violations
FROM flights
UNION ALL
SELECT 'departure_hour' AS column_name, count(departure_hour) AS checked_rows,
       count(*) FILTER (departure_hour NOT BETWEEN 0 AND 23) AS violations
FROM flights
UNION ALL
SELECT 'arrival_hour' AS column_name, count(arrival_hour) AS checked_rows,
       count(*) FILTER (arrival_hour NOT BETWEEN 0 AND 23) AS violations
FROM flights
UNION ALL
SELECT 'day_of_week' AS column_name, count(day_of_week) AS checked_rows,
       count(*) FILTER (day_of_week NOT BETWEEN 1 AND 7) AS violations
FROM flights
