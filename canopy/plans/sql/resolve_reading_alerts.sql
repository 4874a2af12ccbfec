-- Alerts with the sensor's next reading that raises none.
WITH j AS (
    SELECT r.id AS reading_id, r.sensor_id, timezone('UTC', r.ts) AS ts, r.value,
           CASE WHEN r.value IS NULL OR isnan(r.value) OR t.id IS NULL THEN NULL
                WHEN r.value < CAST(t.min_value AS DOUBLE) OR r.value > CAST(t.max_value AS DOUBLE) THEN 'out_of_range'
                WHEN upper(t.code) = 'SOIL_MOISTURE' AND r.value < 30 THEN 'low_moisture' END AS alert_type,
           CAST(t.min_value AS DOUBLE) AS lo, CAST(t.max_value AS DOUBLE) AS expected_max
    FROM readings r LEFT JOIN sensors s ON r.sensor_id = s.id LEFT JOIN sensor_types t ON s.sensor_type_id = t.id
),
v AS (
    SELECT *, first_value(CASE WHEN alert_type IS NULL THEN {'t': ts, 'i': reading_id} END IGNORE NULLS)
           OVER (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
    FROM j WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT reading_id, sensor_id, ts, n.i AS resolved_by, n.t AS resolved_at FROM v WHERE alert_type IS NOT NULL
