-- Per site, the readings of the first non-empty window of 60, 360 and 1440 minutes.
WITH cat AS (
    SELECT s.id AS sensor_id, s.site_id,
           regexp_replace(s.sensor_code, '^\s+|\s+$', '', 'g') AS sensor_code,
           lower(trim(t.code)) AS channel
    FROM sensors s LEFT JOIN sensor_types t ON s.sensor_type_id = t.id
),
clean AS (
    SELECT r.id, r.sensor_id, c.site_id,
           coalesce(c.sensor_code, 'sensor_' || CAST(r.sensor_id AS VARCHAR)) AS sensor_code,
           c.channel,
           CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value,
           timezone('UTC', r.ts) AS ts
    FROM readings r LEFT JOIN cat c ON r.sensor_id = c.sensor_id
    WHERE r.ts IS NOT NULL
),
scoped AS (
    SELECT * FROM clean
    WHERE site_id IS NOT NULL AND ts BETWEEN TIMESTAMP '2025-06-04 00:00:00' - INTERVAL 1440 MINUTE AND TIMESTAMP '2025-06-04 00:00:00'
),
tier AS (
    SELECT site_id,
           CASE WHEN max(ts) >= TIMESTAMP '2025-06-04 00:00:00' - INTERVAL 60 MINUTE THEN 60
                WHEN max(ts) >= TIMESTAMP '2025-06-04 00:00:00' - INTERVAL 360 MINUTE THEN 360
                ELSE 1440 END AS window_minutes
    FROM scoped GROUP BY site_id
),
win AS (
    SELECT s.*, t.window_minutes FROM scoped s JOIN tier t USING (site_id)
    WHERE s.ts >= TIMESTAMP '2025-06-04 00:00:00' - to_minutes(t.window_minutes)
)
SELECT site_id, window_minutes, id, sensor_id, channel, value, ts FROM win
