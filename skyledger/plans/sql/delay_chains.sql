WITH legs AS (
    SELECT tail_number, flight_date, departure_hour, flight_number,
           coalesce(max(late_aircraft_delay), 0) AS minutes
    FROM flights
    WHERE cancelled = 0 AND departure_hour BETWEEN 0 AND 23 AND flight_date IS NOT NULL
      AND flight_number IS NOT NULL AND tail_number NOT IN ('', 'UNKNOWN')
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number, flight_date
                                 ORDER BY departure_hour, flight_number) AS leg_no
    FROM legs
)
SELECT tail_number, flight_date, root.departure_hour, root.flight_number,
       count(*) AS follower_count,
       sum(follower.minutes)::BIGINT AS knock_on_minutes,
       arg_max(follower.departure_hour, follower.leg_no) AS last_hour
FROM (FROM numbered WHERE leg_no > 1 AND minutes > 0) follower
ASOF JOIN (FROM numbered WHERE leg_no = 1 OR minutes <= 0) root
    USING (tail_number, flight_date, leg_no)
GROUP BY ALL
