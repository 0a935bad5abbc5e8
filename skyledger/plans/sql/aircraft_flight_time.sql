SELECT tail_number, date_trunc('month', flight_date)::DATE AS flight_month,
       count(*) AS flight_count,
       count(DISTINCT flight_date) AS days_flown,
       sum(distance) / 500 AS flight_time_hours,
       sum(flight_time_hours) OVER (PARTITION BY tail_number ORDER BY flight_month) AS hours_to_date
FROM flights
WHERE cancelled = 0 AND isfinite(distance) AND distance > 0
  AND flight_date IS NOT NULL AND tail_number NOT IN ('', 'UNKNOWN')
GROUP BY tail_number, flight_month
