-- Per site, its newest reading time next to the reporting instant.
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
)
SELECT site_id, max(ts) AS last_ts, TIMESTAMP '2025-06-04 00:00:00' AS as_of, CAST(epoch_us(TIMESTAMP '2025-06-04 00:00:00') - epoch_us(max(ts)) AS DOUBLE) / 1e6 AS age_seconds FROM clean WHERE site_id IS NOT NULL GROUP BY site_id
