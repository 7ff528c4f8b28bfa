SELECT trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, ratecode_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, source_month,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Disputed' ELSE 'Unknown' END AS payment_type,
       CAST(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)) AS BIGINT) AS trip_duration,
       CASE WHEN trip_distance IS NULL THEN NULL WHEN trip_distance <= 2 THEN '0-2 km' WHEN trip_distance <= 5 THEN '2-5 km' ELSE '>5 km' END AS distance_category,
       CASE WHEN fare_amount = 0 THEN NULL ELSE tip_amount / fare_amount END AS tip_percentage,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek
FROM taxi_trips
