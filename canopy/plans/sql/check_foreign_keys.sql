-- Child values that match no parent, per declared foreign key.
WITH o1 AS (SELECT 'sensors.site_id' AS fk, site_id AS value, count(*) AS n FROM sensors WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT id FROM sites WHERE id IS NOT NULL) GROUP BY site_id),
o2 AS (SELECT 'sensors.sensor_type_id' AS fk, sensor_type_id AS value, count(*) AS n FROM sensors WHERE sensor_type_id IS NOT NULL AND sensor_type_id NOT IN (SELECT id FROM sensor_types WHERE id IS NOT NULL) GROUP BY sensor_type_id),
o3 AS (SELECT 'readings.sensor_id' AS fk, sensor_id AS value, count(*) AS n FROM readings WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT id FROM sensors WHERE id IS NOT NULL) GROUP BY sensor_id)
SELECT * FROM o1 UNION ALL SELECT * FROM o2 UNION ALL SELECT * FROM o3
