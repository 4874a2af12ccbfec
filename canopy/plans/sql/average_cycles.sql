-- One row of six channel values and validity flags per device cycle.
WITH d AS (SELECT DISTINCT site_id, timezone('UTC', cycle_ts) AS cycle_ts, channel, sample_no, adc FROM adc_samples),
cal AS (
    SELECT *,
        CAST(CASE
            WHEN adc IS NULL THEN NULL
            WHEN channel = 'co2' THEN 350 + trunc(CAST(adc AS BIGINT) * 1650 / 4095.0)
            WHEN channel IN ('soil_moisture', 'light') THEN least(greatest(adc / 4095.0 * 100, 0), 100)
            WHEN channel = 'soil_temp' THEN least(greatest(CASE WHEN adc / 4095.0 * 330 > 50 THEN 20 + 0.3 * (adc / 4095.0 * 330 - 50) ELSE adc / 4095.0 * 330 END, 15), 35)
            WHEN channel = 'air_temp' THEN least(greatest(15 + trunc(CAST(adc AS BIGINT) * 25 / 4095.0), 15), 40)
            WHEN channel = 'air_humidity' THEN least(greatest(20 + trunc(CAST(adc AS BIGINT) * 70 / 4095.0), 20), 90)
        END AS DOUBLE) AS value
    FROM d
),
pairs AS (
    SELECT site_id, cycle_ts, sample_no,
           max(value) FILTER (WHERE channel = 'air_temp') AS t,
           max(value) FILTER (WHERE channel = 'air_humidity') AS h,
           bool_or(adc BETWEEN 0 AND 4095) FILTER (WHERE channel = 'air_temp') AS t_ok,
           bool_or(adc BETWEEN 0 AND 4095) FILTER (WHERE channel = 'air_humidity') AS h_ok
    FROM cal GROUP BY ALL
),
air AS (
    SELECT site_id, cycle_ts,
           avg(t) FILTER (WHERE coalesce(t_ok, false) AND coalesce(h_ok, false)) AS air_temp,
           avg(h) FILTER (WHERE coalesce(t_ok, false) AND coalesce(h_ok, false)) AS air_humidity,
           count(*) FILTER (WHERE coalesce(t_ok, false) AND coalesce(h_ok, false)) > 0 AS air_ok
    FROM pairs GROUP BY ALL
),
rest AS (
    SELECT site_id, cycle_ts,
           avg(value) FILTER (WHERE channel = 'soil_temp' AND adc BETWEEN 0 AND 4095) AS soil_temp,
           count(*) FILTER (WHERE channel = 'soil_temp' AND adc BETWEEN 0 AND 4095) > 0 AS soil_temp_ok,
           max(value) FILTER (WHERE channel = 'soil_moisture' AND sample_no = 0) AS soil_moisture,
           max(value) FILTER (WHERE channel = 'light' AND sample_no = 0) AS light,
           max(value) FILTER (WHERE channel = 'co2' AND sample_no = 0) AS co2
    FROM cal GROUP BY ALL
),
cyc AS (
    SELECT r.site_id, r.cycle_ts, r.soil_temp, r.co2, a.air_temp, a.air_humidity, r.soil_moisture, r.light, a.air_ok, r.soil_temp_ok
    FROM rest r JOIN air a USING (site_id, cycle_ts)
)
SELECT site_id, cycle_ts, soil_temp, co2, air_temp, air_humidity, soil_moisture, light, air_ok, soil_temp_ok FROM cyc
