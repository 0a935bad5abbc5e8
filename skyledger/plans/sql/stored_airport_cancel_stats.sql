SELECT origin_airport, count(*) AS flights,
       ((20000 * count(*) FILTER (cancelled = 1) + count(*)) // (2 * count(*))) / 100 AS cancel_pct
FROM stored_flights
GROUP BY origin_airport
ORDER BY cancel_pct DESC, origin_airport NULLS LAST
LIMIT 10
