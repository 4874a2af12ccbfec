-- Per site, channel and 30-second bucket, the last non-null value.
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
)
SELECT site_id, channel, bucket, value FROM b
