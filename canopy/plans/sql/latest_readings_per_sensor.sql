-- Every reading with its sensor's newest timestamp; ties kept.
WITH r AS (SELECT id, sensor_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, timezone('UTC', ts) AS ts FROM readings),
m AS (SELECT sensor_id, max(ts) AS ts FROM r GROUP BY sensor_id)
SELECT r.id, r.sensor_id, r.value, r.ts FROM r JOIN m ON r.sensor_id = m.sensor_id AND r.ts = m.ts
