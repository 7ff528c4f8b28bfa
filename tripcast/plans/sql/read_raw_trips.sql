SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, payment_type,
       fare_amount, tip_amount, pickup_location_id, source_month
FROM taxi_trips
