WITH RECURSIVE flown AS (
    SELECT DISTINCT airline, origin_airport, destination_airport FROM flights
    WHERE cancelled = 0 AND origin_airport <> destination_airport AND airline IS NOT NULL
), links (airline, airport, neighbour) AS (
    SELECT airline, origin_airport, destination_airport FROM flown
    UNION ALL
    SELECT airline, destination_airport, origin_airport FROM flown
), reach AS (
    SELECT airline, airport, airport AS reached FROM links
    UNION
    SELECT airline, neighbour, reached FROM reach JOIN links USING (airline, airport)
)
SELECT airline, airport, min(reached) AS component, count(*) AS component_size
FROM reach
GROUP BY ALL
