-- Aligned series: 30-second buckets, last value per channel, fill from at most 10 earlier rows.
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
b AS (
    SELECT site_id, channel,
           make_timestamp(epoch_us(ts) - (epoch_us(ts) % 30000000)) AS bucket,
           arg_max(value, {'t': ts, 'i': id}) AS value
    FROM clean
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
)
SELECT site_id, bucket, soil_temp, co2, air_temp, air_humidity, soil_moisture, light FROM a
