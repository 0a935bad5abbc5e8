WITH winners AS (
    SELECT * FROM flight_updates
    WHERE flight_date IS NOT NULL AND airline IS NOT NULL
      AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_date, airline, flight_number, origin_airport
                               ORDER BY event_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM flights
    ANTI JOIN winners USING (flight_date, airline, flight_number, origin_airport)
    UNION ALL BY NAME
    SELECT * EXCLUDE (kind, event_at, sent_at) FROM winners WHERE kind <> 'withdrawn'
)
SELECT * FROM merged
