SELECT *,
       concat_ws(',', if(length(airline) > 10, 'airline', NULL),
                 if(length(tail_number) > 20, 'tail_number', NULL),
                 if(length(origin_airport) > 10, 'origin_airport', NULL),
                 if(length(destination_airport) > 10, 'destination_airport', NULL),
                 if(length(cancellation_reason) > 1, 'cancellation_reason', NULL)) AS too_long
FROM flights
WHERE too_long <> ''
