SELECT airline,
       (SELECT min(l.airline) FROM airlines l WHERE l.iata_code = f.airline) AS airline_name,
       avg((departure_delay::BIGINT + arrival_delay) / 2) AS avg_delay,
       count(*) AS flight_count
FROM (SELECT DISTINCT * FROM flight_updates) f
WHERE kind = 'arrived' AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
GROUP BY airline
