SELECT airline,
       (SELECT min(l.airline) FROM airlines l WHERE l.iata_code = f.airline) AS airline_name,
       count(*) AS total_flights,
       count(*) FILTER (cancelled = 1) / count(*) * 100 AS cancellation_percentage,
       count(*) FILTER (diverted = 1) / count(*) * 100 AS diversion_percentage,
       count(*) FILTER (distance > 1000) / count(*) * 100 AS long_haul_percentage,
       avg((departure_delay::BIGINT + arrival_delay) / 2) AS avg_delay,
       avg((departure_delay > 0)::INT) * 100 AS delay_percentage,
       sum(distance) FILTER (isfinite(distance) AND distance > 0) / 500 AS flight_time_hours
FROM flights f
GROUP BY airline
