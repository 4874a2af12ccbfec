-- NOT NULL, length and decimal-range violations of stored rows.
WITH v0 AS (SELECT 'readings' AS "table", id AS row_id, 'sensor_id' AS "column", 'not_null' AS rule FROM readings WHERE sensor_id IS NULL),
v1 AS (SELECT 'readings' AS "table", id AS row_id, 'ts' AS "column", 'not_null' AS rule FROM readings WHERE ts IS NULL),
v2 AS (SELECT 'readings' AS "table", id AS row_id, 'value' AS "column", 'not_null' AS rule FROM readings WHERE value IS NULL),
v3 AS (SELECT 'readings' AS "table", id AS row_id, 'value' AS "column", 'decimal_range' AS rule FROM readings WHERE value IS NOT NULL AND (isnan(value) OR abs(value) >= 1000000)),
v4 AS (SELECT 'readings' AS "table", id AS row_id, 'status' AS "column", 'max_length' AS rule FROM readings WHERE length(status) > 20),
v5 AS (SELECT 'sites' AS "table", id AS row_id, 'name' AS "column", 'not_null' AS rule FROM sites WHERE name IS NULL),
v6 AS (SELECT 'sites' AS "table", id AS row_id, 'location' AS "column", 'not_null' AS rule FROM sites WHERE location IS NULL),
v7 AS (SELECT 'sites' AS "table", id AS row_id, 'name' AS "column", 'max_length' AS rule FROM sites WHERE length(name) > 200),
v8 AS (SELECT 'sites' AS "table", id AS row_id, 'location' AS "column", 'max_length' AS rule FROM sites WHERE length(location) > 200),
v9 AS (SELECT 'sites' AS "table", id AS row_id, 'crop' AS "column", 'max_length' AS rule FROM sites WHERE length(crop) > 50),
v10 AS (SELECT 'sites' AS "table", id AS row_id, 'status' AS "column", 'max_length' AS rule FROM sites WHERE length(status) > 20),
v11 AS (SELECT 'sensors' AS "table", id AS row_id, 'sensor_code' AS "column", 'not_null' AS rule FROM sensors WHERE sensor_code IS NULL),
v12 AS (SELECT 'sensors' AS "table", id AS row_id, 'sensor_code' AS "column", 'max_length' AS rule FROM sensors WHERE length(sensor_code) > 50),
v13 AS (SELECT 'sensors' AS "table", id AS row_id, 'location' AS "column", 'max_length' AS rule FROM sensors WHERE length(location) > 100),
v14 AS (SELECT 'sensors' AS "table", id AS row_id, 'status' AS "column", 'max_length' AS rule FROM sensors WHERE length(status) > 20)
SELECT * FROM v0 UNION ALL SELECT * FROM v1 UNION ALL SELECT * FROM v2 UNION ALL SELECT * FROM v3 UNION ALL SELECT * FROM v4 UNION ALL SELECT * FROM v5 UNION ALL SELECT * FROM v6 UNION ALL SELECT * FROM v7 UNION ALL SELECT * FROM v8 UNION ALL SELECT * FROM v9 UNION ALL SELECT * FROM v10 UNION ALL SELECT * FROM v11 UNION ALL SELECT * FROM v12 UNION ALL SELECT * FROM v13 UNION ALL SELECT * FROM v14
