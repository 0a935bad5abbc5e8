WITH reports AS (
    SELECT DISTINCT *, epoch_us(sent_at) - epoch_us(event_at) > 3600e6 AS is_late
    FROM flight_updates
    WHERE kind IN ('departed', 'cancelled')
)
SELECT origin_airport,
       to_timestamp(floor(epoch_us(event_at) / 21600e6) * 21600) AS period_start,
       count(*) FILTER (NOT is_late) AS total_flights,
       count(*) FILTER (NOT is_late AND kind = 'cancelled') AS cancelled_flights,
       cancelled_flights / nullif(total_flights, 0) * 100 AS cancellation_percentage,
       count(*) FILTER (is_late) AS late_messages
FROM reports
GROUP BY origin_airport, period_start
