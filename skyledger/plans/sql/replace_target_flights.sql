SELECT flight_date AS date,
       day_of_week,
       airline,
       flight_number,
       tail_number,
       origin_airport,
       destination_airport,
       departure_delay::FLOAT AS departure_delay,
       distance::FLOAT AS distance,
       arrival_delay::FLOAT AS arrival_delay,
       diverted,
       cancelled,
       cancellation_reason,
       air_system_delay::FLOAT AS air_system_delay,
       security_delay::FLOAT AS security_delay,
       airline_delay::FLOAT AS airline_delay,
       late_aircraft_delay::FLOAT AS late_aircraft_delay,
       weather_delay::FLOAT AS weather_delay,
       departure_hour,
       arrival_hour,
       coalesce(f.distance > 1000, false) AS is_long_haul,
       CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN departure_hour BETWEEN 12 AND 17 THEN 'Day'
            WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening'
            ELSE 'Night' END AS day_part
FROM flights f
WHERE (length(airline) > 10 OR length(tail_number) > 20 OR length(origin_airport) > 10
       OR length(destination_airport) > 10 OR length(cancellation_reason) > 1) IS NOT TRUE
