SELECT count(*) AS total_rows,
       total_rows - (SELECT count(*) FROM flights WHERE COLUMNS(*) IS NULL) AS non_empty_rows,
       (SELECT count(*) FROM flights WHERE COLUMNS(*) IS NULL) AS empty_rows,
       total_rows - count(flight_date) AS null_date,
       total_rows - count(airline) AS null_airline,
       total_rows - count(origin_airport) AS null_origin_airport,
       total_rows - count(destination_airport) AS null_destination_airport
FROM flights
