SELECT origin_airport, destination_airport, count(*) AS flight_estimate
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()
