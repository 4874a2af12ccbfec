-- Per sensor: volume, null values, status shares, repeats, late and clock-ahead rows.
WITH cat AS (SELECT id AS sensor_id, site_id, regexp_replace(sensor_code, '^\s+|\s+$', '', 'g') AS sensor_code FROM sensors),
per AS (
    SELECT sensor_id, count(*) AS readings,
           count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_values,
           count(*) FILTER (WHERE status = 'suspect') AS suspect,
           count(*) FILTER (WHERE status = 'calibrating') AS calibrating,
           count(*) FILTER (WHERE status IS NULL) AS no_status,
           count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(ts) > 3600000000) AS late,
           count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(ts) < 0) AS clock_ahead,
           count(DISTINCT {'t': ts, 'v': CASE WHEN isnan(value) THEN NULL ELSE value END}) AS n_distinct,
           timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
    FROM readings GROUP BY sensor_id
)
SELECT p.sensor_id, c.site_id, coalesce(c.sensor_code, 'sensor_' || CAST(p.sensor_id AS VARCHAR)) AS sensor_code,
       c.site_id IS NOT NULL AS registered, readings, null_values, suspect, calibrating, no_status,
       readings - n_distinct AS repeated, late, clock_ahead, first_ts, last_ts
FROM per p LEFT JOIN cat c USING (sensor_id)
