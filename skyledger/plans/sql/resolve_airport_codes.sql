WITH uses AS (
    SELECT *, EXISTS (FROM airports WHERE iata_code = code) AS listed
    FROM (
        SELECT 'origin' AS side, airline, flight_number, origin_airport AS code FROM flights
        UNION ALL
        SELECT 'destination', airline, flight_number, destination_airport FROM flights)
    WHERE code IS NOT NULL
), usual AS (
    SELECT side, airline, flight_number, if(listed, code, NULL) AS usual_code
    FROM uses
    GROUP BY side, airline, flight_number, code, listed
    QUALIFY row_number() OVER (
        PARTITION BY side, airline, flight_number ORDER BY count(*) DESC, listed DESC, code) = 1
), unlisted AS (
    SELECT code, count(*) AS use_count FROM uses WHERE NOT listed GROUP BY code
), support AS (
    SELECT code, usual_code, count(*) AS votes
    FROM uses JOIN usual USING (side, airline, flight_number)
    WHERE usual_code IS NOT NULL
    GROUP BY code, usual_code
)
SELECT unlisted.code, use_count, usual_code AS resolved_code, coalesce(votes, 0) AS supporting_uses,
       (SELECT min(airport) FROM airports WHERE iata_code = usual_code) AS airport_name
FROM unlisted LEFT JOIN support ON support.code = unlisted.code AND 2 * votes > use_count
