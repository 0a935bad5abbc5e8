SELECT 'weekday' AS rule, count(*) AS checked_rows,
       count(*) FILTER (day_of_week <> isodow(flight_date)) AS violations
FROM flights WHERE flight_date IS NOT NULL AND day_of_week IS NOT NULL
UNION ALL
SELECT 'reason_given', count(*), count(*) FILTER (cancellation_reason IS NULL)
FROM flights WHERE cancelled = 1
UNION ALL
SELECT 'reason_absent', count(*), count(cancellation_reason) FROM flights WHERE cancelled = 0
UNION ALL
SELECT 'no_arrival', count(*), count(arrival_delay) FROM flights WHERE cancelled = 1
UNION ALL
SELECT 'cause_sum', count(*), count(*) FILTER (causes <> arrival_delay)
FROM (SELECT arrival_delay,
             list_sum([air_system_delay, security_delay, airline_delay, late_aircraft_delay,
                       weather_delay]) AS causes
      FROM flights)
WHERE arrival_delay IS NOT NULL AND causes IS NOT NULL
UNION ALL
SELECT 'two_airports', count(*), count(*) FILTER (origin_airport = destination_airport)
FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
