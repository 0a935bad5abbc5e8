WITH delayed AS (
    SELECT DISTINCT update_id, origin_airport, event_at, departure_delay
    FROM flight_updates
    WHERE kind = 'departed' AND origin_airport IS NOT NULL AND departure_delay > 0
), paused AS (
    SELECT *, epoch_us(event_at) - lag(epoch_us(event_at)) OVER in_order > 7200e6 AS starts_burst
    FROM delayed
    WINDOW in_order AS (PARTITION BY origin_airport ORDER BY event_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER in_order AS burst
    FROM paused
    WINDOW in_order AS (PARTITION BY origin_airport ORDER BY event_at)
)
SELECT origin_airport, min(event_at) AS first_at, max(event_at) AS last_at,
       count(*) AS delayed_flights, sum(departure_delay)::BIGINT AS delay_minutes
FROM numbered
GROUP BY origin_airport, burst
