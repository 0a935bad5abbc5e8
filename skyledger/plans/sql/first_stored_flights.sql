SELECT id, flight_date AS date, day_of_week, airline, flight_number, tail_number,
       origin_airport, destination_airport,
       departure_delay::DOUBLE AS departure_delay,
       distance,
       arrival_delay::DOUBLE AS arrival_delay,
       diverted, cancelled, cancellation_reason,
       air_system_delay::DOUBLE AS air_system_delay,
       security_delay::DOUBLE AS security_delay,
       airline_delay::DOUBLE AS airline_delay,
       late_aircraft_delay::DOUBLE AS late_aircraft_delay,
       weather_delay::DOUBLE AS weather_delay,
       departure_hour, arrival_hour,
       coalesce(distance > 1000, false) AS is_long_haul,
       CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN departure_hour BETWEEN 12 AND 17 THEN 'Day'
            WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening'
            ELSE 'Night' END AS day_part
FROM stored_flights
ORDER BY id
LIMIT 10
