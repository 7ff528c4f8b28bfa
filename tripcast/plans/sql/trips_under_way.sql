WITH cur AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
), trips AS (SELECT * FROM cur WHERE b > a),
hours AS (SELECT date_trunc('hour', a) AS h, count(*) AS pickups FROM trips GROUP BY ALL),
instants AS (  -- the number under way is largest at an hour's start or at a pickup
  SELECT h, h AS t FROM hours UNION SELECT date_trunc('hour', a), a FROM trips
), busy AS (
  SELECT h, t, count(trips.a) AS n FROM instants LEFT JOIN trips ON a <= t AND b > t GROUP BY ALL
), spent AS (
  SELECT h, sum(epoch_us(least(b, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h))) / 3600000000 AS avg_trips
  FROM hours JOIN trips ON a < h + INTERVAL 1 HOUR AND b > h GROUP BY h
)
SELECT h AS hour_start, any_value(pickups) AS pickups, max(n) AS peak_trips, any_value(avg_trips) AS avg_trips
FROM busy JOIN hours USING (h) JOIN spent USING (h) GROUP BY h
