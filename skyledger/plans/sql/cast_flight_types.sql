WITH typed AS (
    SELECT CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND flight_date >= '0001' THEN try_cast(flight_date AS DATE) END AS flight_date,
           airline, tail_number, origin_airport, destination_airport, cancellation_reason,
           nullif(regexp_extract(
               COLUMNS('.*_delay|.*_hour|day_of_week|flight_number|distance|diverted|cancelled'),
               '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'), '')::FLOAT AS "\0"
    FROM flights_text
)
SELECT flight_date, day_of_week, airline, flight_number, tail_number, origin_airport,
       destination_airport, departure_delay, distance, arrival_delay, diverted, cancelled,
       cancellation_reason, air_system_delay, security_delay, airline_delay,
       late_aircraft_delay, weather_delay, departure_hour, arrival_hour
FROM typed
