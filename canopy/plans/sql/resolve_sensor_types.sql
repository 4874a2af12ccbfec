-- Each registration's sensor type id, or null.
WITH t AS (SELECT lower(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS k, id FROM sensor_types)
SELECT r.registration_id, r.type_code, t.id AS sensor_type_id FROM sensor_registrations r LEFT JOIN t ON lower(regexp_replace(r.type_code, '^\s+|\s+$', '', 'g')) = t.k
