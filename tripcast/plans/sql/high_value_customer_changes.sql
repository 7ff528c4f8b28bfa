WITH months AS (SELECT DISTINCT source_month AS m FROM taxi_trips),
cur AS (
  SELECT m, trip_id, CASE WHEN fare_amount = 0 THEN NULL ELSE tip_amount / fare_amount END AS tip
  FROM months JOIN taxi_trips ON source_month <= m
  WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m, trip_id ORDER BY source_month DESC) = 1
), totals AS (
  SELECT m, customer_id, count(*) AS number_of_trips,
         CAST(sum(total_spent) AS DECIMAL(22,2)) AS total_spent, avg(tip) AS avg_tip_percentage
  FROM cur LEFT JOIN customer_data USING (trip_id)
  GROUP BY m, customer_id
), marked AS (
  SELECT *, coalesce(number_of_trips > 10 AND total_spent > 300 AND round(avg_tip_percentage, 9) > 0.15, false) AS now
  FROM totals
), changed AS (
  SELECT *, coalesce(lag(now) OVER (PARTITION BY customer_id ORDER BY m), false) AS was FROM marked
)
SELECT m AS source_month, customer_id, CASE WHEN now THEN 'entered' ELSE 'left' END AS change,
       number_of_trips, total_spent, avg_tip_percentage
FROM changed WHERE now <> was
