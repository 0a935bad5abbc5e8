WITH both_sides AS (
    SELECT * REPLACE (distance::FLOAT AS distance), true AS is_source FROM flights
    UNION ALL
    SELECT * EXCLUDE (id) REPLACE (distance::FLOAT AS distance), false FROM stored_flights
), versions AS (
    SELECT * EXCLUDE (is_source),
           count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_target
    FROM both_sides
    GROUP BY ALL
)
SELECT flight_date,
       sum(in_source)::BIGINT AS source_rows,
       sum(in_target)::BIGINT AS target_rows,
       sum(least(in_source, in_target))::BIGINT AS matched_rows,
       source_rows - matched_rows AS missing_rows,
       target_rows - matched_rows AS surplus_rows
FROM versions
GROUP BY flight_date
