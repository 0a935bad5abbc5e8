SELECT flight_date, airline, flight_number, origin_airport,
       kind AS status, update_id, event_at, departure_delay, arrival_delay,
       count(*) OVER flight AS message_count
FROM (SELECT DISTINCT * FROM flight_updates)
WHERE flight_date IS NOT NULL AND airline IS NOT NULL
  AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, airline, flight_number, origin_airport)
QUALIFY row_number() OVER (flight ORDER BY event_at DESC, update_id DESC) = 1
    AND kind <> 'withdrawn'
