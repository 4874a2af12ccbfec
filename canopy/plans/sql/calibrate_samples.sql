-- Each distinct raw sample with its calibrated value.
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
)
SELECT site_id, cycle_ts, channel, sample_no, adc, value FROM cal
