SELECT d.update_id AS departure_id, d.airline, d.event_at AS departed_at,
       a.update_id AS arrival_id,
       (epoch_us(a.event_at) - epoch_us(d.event_at)) / 60e6 AS flight_minutes
FROM (FROM flight_updates WHERE kind = 'departed') d
LEFT JOIN (FROM flight_updates WHERE kind = 'arrived') a
       ON a.flight_date = d.flight_date AND a.airline = d.airline
      AND a.flight_number = d.flight_number AND a.origin_airport = d.origin_airport
      AND epoch_us(a.event_at) - epoch_us(d.event_at) BETWEEN 0 AND 86400e6
QUALIFY row_number() OVER (PARTITION BY d.update_id ORDER BY a.event_at, a.update_id) = 1
