WITH legs AS (
    SELECT tail_number, flight_date, departure_hour, flight_number,
           max(departure_delay) AS departure_delay, max(arrival_delay) AS arrival_delay
    FROM flights
    WHERE cancelled = 0 AND departure_hour BETWEEN 0 AND 23 AND flight_date IS NOT NULL
      AND flight_number IS NOT NULL AND tail_number NOT IN ('', 'UNKNOWN')
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(arrival_delay) OVER (PARTITION BY tail_number, flight_date
                                       ORDER BY departure_hour, flight_number) AS inbound
    FROM legs
)
SELECT departure_hour,
       CASE WHEN inbound >= 60 THEN 'very_late' WHEN inbound >= 15 THEN 'late'
            WHEN inbound >= 1 THEN 'slight' ELSE 'on_time' END AS inbound_band,
       count(*) AS pair_count,
       count(*) FILTER (departure_delay > 0) AS delayed_departures,
       avg(departure_delay) AS avg_departure_delay
FROM pairs
WHERE inbound IS NOT NULL AND departure_delay IS NOT NULL
GROUP BY ALL
