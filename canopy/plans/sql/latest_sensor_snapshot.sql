-- Per site, the newest raw value of each modelled channel.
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
SELECT site_id,
       arg_max(value, {'t': ts, 'i': id}) FILTER (WHERE channel = 'soil_temp') AS soil_temp,
       arg_max(value, {'t': ts, 'i': id}) FILTER (WHERE channel = 'co2') AS co2,
       arg_max(value, {'t': ts, 'i': id}) FILTER (WHERE channel = 'air_temp') AS air_temp,
       arg_max(value, {'t': ts, 'i': id}) FILTER (WHERE channel = 'air_humidity') AS air_humidity,
       arg_max(value, {'t': ts, 'i': id}) FILTER (WHERE channel = 'soil_moisture') AS soil_moisture,
       arg_max(value, {'t': ts, 'i': id}) FILTER (WHERE channel = 'light') AS light,
       max(ts) AS latest_ts
FROM clean WHERE channel IN ('soil_temp', 'co2', 'air_temp', 'air_humidity', 'soil_moisture', 'light') GROUP BY site_id
