WITH positions AS (
    SELECT iata_code,
           [cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))] AS point
    FROM airports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY latitude, longitude) = 1
), measured AS (
    SELECT origin_airport, destination_airport, distance,
           2 * 3958.8 * asin(least(list_distance(o.point, d.point) / 2, 1)) AS great_circle_miles
    FROM flights
    JOIN positions o ON o.iata_code = origin_airport
    JOIN positions d ON d.iata_code = destination_airport
    WHERE isfinite(distance) AND origin_airport <> destination_airport
)
SELECT origin_airport, destination_airport, great_circle_miles,
       count(*) AS flight_count, avg(distance) AS avg_distance,
       count(*) FILTER (abs(distance - great_circle_miles) > 0.1 * great_circle_miles)
           AS suspect_flights
FROM measured
GROUP BY ALL
