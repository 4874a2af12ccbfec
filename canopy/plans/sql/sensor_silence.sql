-- Per sensor, every silence longer than 30 minutes between consecutive readings.
WITH r AS (
    SELECT sensor_id, timezone('UTC', ts) AS ts,
           lag(timezone('UTC', ts)) OVER (PARTITION BY sensor_id ORDER BY ts) AS prev
    FROM readings WHERE ts IS NOT NULL
)
SELECT sensor_id, prev AS gap_start, ts AS gap_end, CAST(epoch_us(ts) - epoch_us(prev) AS DOUBLE) / 1e6 AS gap_seconds
FROM r
WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 1800000000
