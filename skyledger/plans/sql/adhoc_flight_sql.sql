SELECT date_trunc('month', flight_date)::DATE AS flight_month,
       count(*) AS total_rows,
       count(*) FILTER (distance > 1000) AS long_haul_rows,
       count(*) FILTER (airline IN (SELECT iata_code FROM airlines)) AS rows_with_listed_airline,
       count(*) FILTER (origin_airport IN (SELECT iata_code FROM airports))
           AS rows_with_listed_origin
FROM stored_flights
GROUP BY flight_month
