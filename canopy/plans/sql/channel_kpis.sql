-- Dashboard KPIs per site and channel over the fallback window.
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
),
b AS (
    SELECT site_id, channel,
           make_timestamp(epoch_us(ts) - (epoch_us(ts) % 30000000)) AS bucket,
           arg_max(value, {'t': ts, 'i': id}) AS value
    FROM win
    WHERE value IS NOT NULL AND channel IN ('soil_temp', 'co2', 'air_temp', 'air_humidity', 'soil_moisture', 'light')
    GROUP BY ALL
),
w AS (
    SELECT site_id, bucket,
           max(value) FILTER (WHERE channel = 'soil_temp') AS soil_temp,
           max(value) FILTER (WHERE channel = 'co2') AS co2,
           max(value) FILTER (WHERE channel = 'air_temp') AS air_temp,
           max(value) FILTER (WHERE channel = 'air_humidity') AS air_humidity,
           max(value) FILTER (WHERE channel = 'soil_moisture') AS soil_moisture,
           max(value) FILTER (WHERE channel = 'light') AS light
    FROM b GROUP BY site_id, bucket
),
a AS (
    SELECT site_id, bucket,
           last_value(soil_temp IGNORE NULLS) OVER f AS soil_temp,
           last_value(co2 IGNORE NULLS) OVER f AS co2,
           last_value(air_temp IGNORE NULLS) OVER f AS air_temp,
           last_value(air_humidity IGNORE NULLS) OVER f AS air_humidity,
           last_value(soil_moisture IGNORE NULLS) OVER f AS soil_moisture,
           last_value(light IGNORE NULLS) OVER f AS light
    FROM w
    WINDOW f AS (PARTITION BY site_id ORDER BY bucket ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
),
last_row AS (
    SELECT a.*, t.window_minutes FROM a JOIN tier t USING (site_id)
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY bucket DESC) = 1
),
per AS (SELECT site_id, 'soil_temp' AS channel, arg_max_null(soil_temp, bucket) AS latest, avg(soil_temp) AS mean FROM a GROUP BY site_id UNION ALL SELECT site_id, 'co2' AS channel, arg_max_null(co2, bucket) AS latest, avg(co2) AS mean FROM a GROUP BY site_id UNION ALL SELECT site_id, 'air_temp' AS channel, arg_max_null(air_temp, bucket) AS latest, avg(air_temp) AS mean FROM a GROUP BY site_id UNION ALL SELECT site_id, 'air_humidity' AS channel, arg_max_null(air_humidity, bucket) AS latest, avg(air_humidity) AS mean FROM a GROUP BY site_id UNION ALL SELECT site_id, 'soil_moisture' AS channel, arg_max_null(soil_moisture, bucket) AS latest, avg(soil_moisture) AS mean FROM a GROUP BY site_id UNION ALL SELECT site_id, 'light' AS channel, arg_max_null(light, bucket) AS latest, avg(light) AS mean FROM a GROUP BY site_id),
present AS (SELECT DISTINCT site_id, channel, window_minutes FROM win WHERE value IS NOT NULL AND NOT isnan(value) AND channel IN ('soil_temp', 'co2', 'air_temp', 'air_humidity', 'soil_moisture', 'light'))
SELECT p.site_id, p.channel, CAST(p.window_minutes AS INTEGER) AS window_minutes, per.latest, CASE WHEN per.latest IS NOT NULL THEN per.mean END AS mean FROM present p JOIN per USING (site_id, channel)
