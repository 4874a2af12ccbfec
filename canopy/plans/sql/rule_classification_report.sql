-- Report of the device dryness rule against the training label.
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
tw AS (SELECT * FROM clean WHERE ts BETWEEN TIMESTAMP '2025-06-04 00:00:00' - INTERVAL 1440 MINUTE AND TIMESTAMP '2025-06-04 00:00:00'),
b AS (
    SELECT site_id, channel,
           make_timestamp(epoch_us(ts) - (epoch_us(ts) % 30000000)) AS bucket,
           arg_max(value, {'t': ts, 'i': id}) AS value
    FROM tw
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
ds AS (SELECT site_id, bucket, soil_temp, co2, air_temp, air_humidity, soil_moisture, light, CAST(soil_moisture < 30 AS INTEGER) AS label FROM a WHERE soil_temp IS NOT NULL AND co2 IS NOT NULL AND air_temp IS NOT NULL AND air_humidity IS NOT NULL AND soil_moisture IS NOT NULL AND light IS NOT NULL),
sc AS (SELECT label AS actual, CAST(soil_moisture < 55 AS INTEGER) AS predicted FROM ds),
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)),
cm AS (SELECT g.actual, g.predicted, count(sc.actual) AS n FROM grid g LEFT JOIN sc USING (actual, predicted) GROUP BY ALL),
k AS (
    SELECT sum(n) FILTER (WHERE actual = 0 AND predicted = 0) AS c00, sum(n) FILTER (WHERE actual = 0 AND predicted = 1) AS c01,
           sum(n) FILTER (WHERE actual = 1 AND predicted = 0) AS c10, sum(n) FILTER (WHERE actual = 1 AND predicted = 1) AS c11
    FROM cm
),
m AS (
    SELECT *,
        coalesce(c00 / nullif(c00 + c10, 0), 0) AS p0, coalesce(c00 / nullif(c00 + c01, 0), 0) AS r0,
        coalesce(c11 / nullif(c11 + c01, 0), 0) AS p1, coalesce(c11 / nullif(c11 + c10, 0), 0) AS r1,
        c00 + c01 AS s0, c10 + c11 AS s1, (c00 + c11) / (c00 + c01 + c10 + c11) AS acc
    FROM k
),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, acc AS accuracy FROM f
UNION ALL SELECT '1', p1, r1, f1, s1, acc FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1, acc FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1, acc FROM f
