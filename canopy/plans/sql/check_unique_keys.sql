-- Values of primary and unique keys held by more than one row.
WITH u0 AS (SELECT 'sites.id' AS key, CAST(id AS VARCHAR) AS value, count(*) AS n FROM sites WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) > 1),
u1 AS (SELECT 'sensor_types.id' AS key, CAST(id AS VARCHAR) AS value, count(*) AS n FROM sensor_types WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) > 1),
u2 AS (SELECT 'sensor_types.code' AS key, lower(rtrim(code)) AS value, count(*) AS n FROM sensor_types WHERE code IS NOT NULL GROUP BY lower(rtrim(code)) HAVING count(*) > 1),
u3 AS (SELECT 'system_settings.key' AS key, lower(rtrim(key)) AS value, count(*) AS n FROM system_settings WHERE key IS NOT NULL GROUP BY lower(rtrim(key)) HAVING count(*) > 1),
u4 AS (SELECT 'sensors.id' AS key, CAST(id AS VARCHAR) AS value, count(*) AS n FROM sensors WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) > 1),
u5 AS (SELECT 'sensors.sensor_code' AS key, lower(rtrim(sensor_code)) AS value, count(*) AS n FROM sensors WHERE sensor_code IS NOT NULL GROUP BY lower(rtrim(sensor_code)) HAVING count(*) > 1),
u6 AS (SELECT 'readings.id' AS key, CAST(id AS VARCHAR) AS value, count(*) AS n FROM readings WHERE id IS NOT NULL GROUP BY CAST(id AS VARCHAR) HAVING count(*) > 1)
SELECT * FROM u0 UNION ALL SELECT * FROM u1 UNION ALL SELECT * FROM u2 UNION ALL SELECT * FROM u3 UNION ALL SELECT * FROM u4 UNION ALL SELECT * FROM u5 UNION ALL SELECT * FROM u6
