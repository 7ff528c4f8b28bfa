SELECT trip_id, count(*) AS n
FROM taxi_trips
WHERE trip_id IS NOT NULL
GROUP BY trip_id
HAVING count(*) > 1
