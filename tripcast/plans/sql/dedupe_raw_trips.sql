SELECT DISTINCT * FROM taxi_trips
