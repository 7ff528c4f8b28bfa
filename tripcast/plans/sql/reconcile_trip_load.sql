WITH kinds AS (
  SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL
), files AS (
  SELECT trip_id, source_month, count(*) AS n, sum(copies) AS delivered FROM kinds GROUP BY ALL
), marked AS (
  SELECT *, source_month = max(source_month) OVER (PARTITION BY trip_id) AS latest FROM files
)
SELECT source_month, CAST(sum(delivered) AS BIGINT) AS delivered, CAST(sum(delivered - n) AS BIGINT) AS repeated,
       CAST(sum(CASE WHEN latest THEN 0 ELSE n END) AS BIGINT) AS superseded,
       CAST(sum(CASE WHEN latest THEN n - 1 ELSE 0 END) AS BIGINT) AS competing,
       CAST(count(*) FILTER (latest) AS BIGINT) AS loaded
FROM marked GROUP BY 1
