WITH pm AS (
  SELECT trip_id, source_month, avg(total_amount) AS t
  FROM taxi_trips WHERE trip_id IS NOT NULL
  GROUP BY 1, 2
), pt AS (
  SELECT trip_id, min(source_month) AS first_month, max(source_month) AS latest_month,
         count(*) AS months, arg_min_null(t, source_month) AS first_total,
         arg_max_null(t, source_month) AS latest_total
  FROM pm GROUP BY 1
)
SELECT *, latest_total - first_total AS total_change FROM pt WHERE months >= 2
