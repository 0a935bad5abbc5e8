WITH cells AS (
    SELECT column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (CASE WHEN distance = 0 OR isnan(distance) THEN abs(distance)
                               ELSE distance END AS distance)
        FROM flights))
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       row_count,
       row_count - count(value) AS null_count,
       null_count / nullif(row_count, 0) * 100 AS null_percentage,
       count(DISTINCT value) AS distinct_count
FROM (SELECT column_name, (SELECT count(*) FROM flights) AS row_count FROM (DESCRIBE flights))
LEFT JOIN cells USING (column_name)
GROUP BY column_name, row_count
