-- Largest difference of cumulative shares between the training rows of June 1 and each later day.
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
tw AS (SELECT * FROM clean WHERE ts BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-02 00:00:00'),
b_old AS (
    SELECT site_id, channel,
           make_timestamp(epoch_us(ts) - (epoch_us(ts) % 30000000)) AS bucket,
           arg_max(value, {'t': ts, 'i': id}) AS value
    FROM tw
    WHERE value IS NOT NULL AND channel IN ('soil_temp', 'co2', 'air_temp', 'air_humidity', 'soil_moisture', 'light')
    GROUP BY ALL
),
w_old AS (
    SELECT site_id, bucket,
           max(value) FILTER (WHERE channel = 'soil_temp') AS soil_temp,
           max(value) FILTER (WHERE channel = 'co2') AS co2,
           max(value) FILTER (WHERE channel = 'air_temp') AS air_temp,
           max(value) FILTER (WHERE channel = 'air_humidity') AS air_humidity,
           max(value) FILTER (WHERE channel = 'soil_moisture') AS soil_moisture,
           max(value) FILTER (WHERE channel = 'light') AS light
    FROM b_old GROUP BY site_id, bucket
),
a_old AS (
    SELECT site_id, bucket,
           last_value(soil_temp IGNORE NULLS) OVER f AS soil_temp,
           last_value(co2 IGNORE NULLS) OVER f AS co2,
           last_value(air_temp IGNORE NULLS) OVER f AS air_temp,
           last_value(air_humidity IGNORE NULLS) OVER f AS air_humidity,
           last_value(soil_moisture IGNORE NULLS) OVER f AS soil_moisture,
           last_value(light IGNORE NULLS) OVER f AS light
    FROM w_old
    WINDOW f AS (PARTITION BY site_id ORDER BY bucket ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
),
b_new AS (
    SELECT site_id, channel,
           make_timestamp(epoch_us(ts) - (epoch_us(ts) % 30000000)) AS bucket,
           arg_max(value, {'t': ts, 'i': id}) AS value
    FROM clean
    WHERE value IS NOT NULL AND channel IN ('soil_temp', 'co2', 'air_temp', 'air_humidity', 'soil_moisture', 'light')
    GROUP BY ALL
),
w_new AS (
    SELECT site_id, bucket,
           max(value) FILTER (WHERE channel = 'soil_temp') AS soil_temp,
           max(value) FILTER (WHERE channel = 'co2') AS co2,
           max(value) FILTER (WHERE channel = 'air_temp') AS air_temp,
           max(value) FILTER (WHERE channel = 'air_humidity') AS air_humidity,
           max(value) FILTER (WHERE channel = 'soil_moisture') AS soil_moisture,
           max(value) FILTER (WHERE channel = 'light') AS light
    FROM b_new GROUP BY site_id, bucket
),
a_new AS (
    SELECT site_id, bucket,
           last_value(soil_temp IGNORE NULLS) OVER f AS soil_temp,
           last_value(co2 IGNORE NULLS) OVER f AS co2,
           last_value(air_temp IGNORE NULLS) OVER f AS air_temp,
           last_value(air_humidity IGNORE NULLS) OVER f AS air_humidity,
           last_value(soil_moisture IGNORE NULLS) OVER f AS soil_moisture,
           last_value(light IGNORE NULLS) OVER f AS light
    FROM w_new
    WINDOW f AS (PARTITION BY site_id ORDER BY bucket ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
),
old AS (UNPIVOT (SELECT soil_temp, co2, air_temp, air_humidity, soil_moisture, light FROM a_old WHERE soil_temp IS NOT NULL AND co2 IS NOT NULL AND air_temp IS NOT NULL AND air_humidity IS NOT NULL AND soil_moisture IS NOT NULL AND light IS NOT NULL) ON soil_temp, co2, air_temp, air_humidity, soil_moisture, light INTO NAME feature VALUE v),
new AS (UNPIVOT (SELECT CAST(bucket AS DATE) AS day, soil_temp, co2, air_temp, air_humidity, soil_moisture, light FROM a_new WHERE bucket >= TIMESTAMP '2025-06-02 00:00:00' AND soil_temp IS NOT NULL AND co2 IS NOT NULL AND air_temp IS NOT NULL AND air_humidity IS NOT NULL AND soil_moisture IS NOT NULL AND light IS NOT NULL) ON soil_temp, co2, air_temp, air_humidity, soil_moisture, light INTO NAME feature VALUE v),
olds AS (SELECT feature, count(*) AS n, avg(v) AS mean FROM old GROUP BY feature),
days AS (SELECT day, feature, count(*) AS n_rows, avg(v) AS day_mean FROM new GROUP BY day, feature),
points AS (
    SELECT day, feature, v, 1 AS is_new FROM new
    UNION ALL SELECT day, feature, v, 0 FROM old JOIN days USING (feature)
),
shares AS (
    SELECT day, feature, sum(is_new) OVER upto AS new_upto, sum(1 - is_new) OVER upto AS old_upto
    FROM points WINDOW upto AS (PARTITION BY day, feature ORDER BY v RANGE UNBOUNDED PRECEDING)
)
SELECT day, feature, any_value(n_rows) AS n_rows, any_value(mean) AS baseline_mean, any_value(day_mean) AS day_mean,
       max(abs(new_upto / n_rows - old_upto / n)) AS distance
FROM shares JOIN days USING (day, feature) JOIN olds USING (feature)
GROUP BY day, feature
