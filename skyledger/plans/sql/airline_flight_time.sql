SELECT airline,
       (SELECT min(l.airline) FROM airlines l WHERE l.iata_code = f.airline) AS airline_name,
       count(*) AS total_flights,
       sum(distance) AS total_distance_miles,
       round(sum(distance) / 500, 2) AS total_flight_time_hours
FROM stored_flights f
WHERE distance IS NOT NULL
GROUP BY airline
ORDER BY total_flight_time_hours DESC, airline NULLS LAST
