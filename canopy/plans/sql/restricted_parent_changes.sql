-- Parents protected by a restricting foreign key, with child counts.
WITH p1 AS (SELECT 'sites' AS parent_table, site_id AS parent_id, 'sensors.site_id' AS fk, count(*) AS n_children FROM sensors WHERE site_id IN (SELECT id FROM sites) GROUP BY site_id),
p2 AS (SELECT 'sensor_types' AS parent_table, sensor_type_id AS parent_id, 'sensors.sensor_type_id' AS fk, count(*) AS n_children FROM sensors WHERE sensor_type_id IN (SELECT id FROM sensor_types) GROUP BY sensor_type_id),
p3 AS (SELECT 'sensors' AS parent_table, sensor_id AS parent_id, 'readings.sensor_id' AS fk, count(*) AS n_children FROM readings WHERE sensor_id IN (SELECT id FROM sensors) GROUP BY sensor_id)
SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3
