SELECT * FROM stored_flights
