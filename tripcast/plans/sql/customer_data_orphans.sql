SELECT cd.trip_id, cd.customer_id, cd.passenger_count, cd.total_spent
FROM customer_data cd
WHERE cd.trip_id IS NULL OR NOT EXISTS (SELECT 1 FROM taxi_trips t WHERE t.trip_id = cd.trip_id)
