WITH long AS (
  UNPIVOT (SELECT source_month, * EXCLUDE (source_month, trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag)
                  REPLACE (vendor_id::DOUBLE AS vendor_id, pickup_location_id::DOUBLE AS pickup_location_id,
                           dropoff_location_id::DOUBLE AS dropoff_location_id, payment_type::DOUBLE AS payment_type)
           FROM taxi_trips)
  ON COLUMNS(* EXCLUDE source_month) INTO NAME column_name VALUE v
), months AS (
  SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS earlier, count(*) AS n
  FROM taxi_trips GROUP BY source_month
), names AS (SELECT DISTINCT column_name FROM long),
filled AS (SELECT source_month, column_name, count(*) AS k FROM long GROUP BY ALL),
points AS (
  SELECT m.source_month, column_name, v, count_if(l.source_month = m.source_month) AS now,
         count_if(l.source_month = m.earlier) AS before
  FROM months m JOIN long l ON l.source_month IN (m.source_month, m.earlier) GROUP BY ALL
), sums AS (
  SELECT source_month, column_name, sum(now) OVER w AS now, sum(before) OVER w AS before
  FROM points WINDOW w AS (PARTITION BY source_month, column_name ORDER BY v)
), moved AS (
  SELECT s.source_month, s.column_name, max(abs(s.now / a.k - s.before / b.k)) AS drift
  FROM sums s JOIN months m USING (source_month)
  JOIN filled a ON a.source_month = s.source_month AND a.column_name = s.column_name
  JOIN filled b ON b.source_month = m.earlier AND b.column_name = s.column_name
  GROUP BY ALL
)
SELECT m.source_month, c.column_name, 1 - coalesce(f.k, 0) / m.n AS null_share, moved.drift
FROM months m CROSS JOIN names c
LEFT JOIN filled f ON f.source_month = m.source_month AND f.column_name = c.column_name
LEFT JOIN moved ON moved.source_month = m.source_month AND moved.column_name = c.column_name
