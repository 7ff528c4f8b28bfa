WITH cur AS (
  SELECT * FROM taxi_trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_month DESC) = 1
)
SELECT cd.customer_id, c.source_month, count(*) AS trips,
       CAST(sum(cd.total_spent) AS DECIMAL(22,2)) AS spend
FROM cur c JOIN customer_data cd ON cd.trip_id = c.trip_id
WHERE cd.customer_id IS NOT NULL
GROUP BY 1, 2
