WITH fates AS (
    SELECT flight_date,
           CASE WHEN NOT (flight_date IS NOT NULL AND airline IS NOT NULL
                          AND flight_number IS NOT NULL AND origin_airport IS NOT NULL)
                  OR (length(airline) > 10 OR length(tail_number) > 20 OR length(origin_airport) > 10
                      OR length(destination_airport) > 10 OR length(cancellation_reason) > 1)
                    THEN 'rejected'
                WHEN is_held THEN 'skipped'
                ELSE 'appended' END AS fate
    FROM flights
    LEFT JOIN (SELECT DISTINCT flight_date, airline, flight_number, origin_airport, true AS is_held
               FROM stored_flights) USING (flight_date, airline, flight_number, origin_airport)
    UNION ALL
    SELECT flight_date, 'stored' FROM stored_flights
)
SELECT flight_date,
       count(*) FILTER (fate = 'stored') AS stored_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'skipped') AS skipped_rows,
       count(*) FILTER (fate = 'appended') AS appended_rows,
       stored_rows + appended_rows AS final_rows
FROM fates
GROUP BY flight_date
