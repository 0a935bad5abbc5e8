SELECT * FROM flights
EXCEPT ALL
SELECT * FROM flights WHERE COLUMNS(*) IS NULL
