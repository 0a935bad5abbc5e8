SELECT min(id) AS id, * EXCLUDE (id), count(*) - 1 AS removed_copies
FROM stored_flights
GROUP BY ALL
