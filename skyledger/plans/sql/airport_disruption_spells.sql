WITH disrupted AS (
    SELECT origin_airport, flight_date, count(*) AS total, count(*) FILTER (cancelled = 1) AS lost
    FROM flights
    WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
    HAVING lost * 10 >= total
), starts AS (
    SELECT origin_airport, flight_date AS first_date FROM disrupted
    EXCEPT
    SELECT origin_airport, flight_date + 1 FROM disrupted
)
SELECT d.origin_airport, first_date, max(flight_date) AS last_date, count(*)::INT AS day_count,
       sum(total)::BIGINT AS total_flights, sum(lost)::BIGINT AS cancelled_flights
FROM disrupted d
ASOF JOIN starts s ON d.origin_airport = s.origin_airport AND flight_date >= first_date
GROUP BY ALL
HAVING count(*) >= 2
