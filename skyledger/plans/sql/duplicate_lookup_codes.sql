SELECT 'airlines' AS lookup, iata_code, count(*) AS listed_rows,
       count(DISTINCT airline) AS name_count, min(airline) AS kept_name,
       (SELECT count(*) FROM flights f WHERE f.airline = iata_code) AS flight_count
FROM airlines WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1
UNION ALL
SELECT 'airports', iata_code, count(*), count(DISTINCT airport), min(airport),
       (SELECT count(*) FROM flights WHERE origin_airport = iata_code)
FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1
