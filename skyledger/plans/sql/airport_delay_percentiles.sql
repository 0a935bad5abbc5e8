WITH sorted AS (
    SELECT origin_airport, count(*) AS n, list_sort(list(departure_delay)) AS delays
    FROM flights
    WHERE departure_delay IS NOT NULL
    GROUP BY origin_airport
)
SELECT origin_airport, n AS flight_count,
       delays[(50 * n + 99) // 100] AS p50,
       delays[(90 * n + 99) // 100] AS p90,
       delays[(99 * n + 99) // 100] AS p99,
       delays[n] AS max_delay
FROM sorted
