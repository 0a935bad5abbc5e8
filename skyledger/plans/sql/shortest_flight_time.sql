WITH RECURSIVE routes AS MATERIALIZED (
    SELECT origin_airport, destination_airport, distance FROM flights
    WHERE cancelled = 0 AND origin_airport <> destination_airport
      AND isfinite(distance) AND distance > 0
    GROUP BY origin_airport, destination_airport, distance
    QUALIFY row_number() OVER (PARTITION BY origin_airport, destination_airport
                               ORDER BY count(*) DESC, distance) = 1
), miles (origin_airport, destination_airport, cost)
    USING KEY (origin_airport, destination_airport) AS (
    SELECT origin_airport, destination_airport, distance FROM routes
    UNION ALL
    SELECT trip.origin_airport, leg.destination_airport, min(trip.cost + distance) AS lowest
    FROM miles trip
    JOIN routes leg ON leg.origin_airport = trip.destination_airport
    LEFT JOIN recurring.miles known ON known.origin_airport = trip.origin_airport
        AND known.destination_airport = leg.destination_airport
    GROUP BY trip.origin_airport, leg.destination_airport, known.cost
    HAVING known.cost IS NULL OR lowest < known.cost
), legs (origin_airport, destination_airport, cost)
    USING KEY (origin_airport, destination_airport) AS (
    SELECT origin_airport, destination_airport, 1 FROM routes
    UNION ALL
    SELECT trip.origin_airport, leg.destination_airport, min(trip.cost + 1) AS lowest
    FROM legs trip
    JOIN routes leg ON leg.origin_airport = trip.destination_airport
    LEFT JOIN recurring.legs known ON known.origin_airport = trip.origin_airport
        AND known.destination_airport = leg.destination_airport
    GROUP BY trip.origin_airport, leg.destination_airport, known.cost
    HAVING known.cost IS NULL OR lowest < known.cost
)
SELECT origin_airport, destination_airport,
       miles.cost / 500 AS flight_time_hours, legs.cost AS fewest_legs
FROM miles JOIN legs USING (origin_airport, destination_airport)
WHERE origin_airport <> destination_airport
