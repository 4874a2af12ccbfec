-- The sites snapshot after applying the change feed.
WITH u AS (
    SELECT site_id,
           arg_max(name, {'t': sent_at, 'i': update_id}) FILTER (WHERE name IS NOT NULL) AS u_name,
           arg_max(location, {'t': sent_at, 'i': update_id}) FILTER (WHERE location IS NOT NULL) AS u_location,
           arg_min(status, {'t': sent_at, 'i': update_id}) AS u_status,
           arg_min(installed_at, {'t': sent_at, 'i': update_id}) AS u_installed_at
    FROM site_updates GROUP BY site_id
)
SELECT coalesce(s.id, u.site_id) AS id,
       CASE WHEN s.id IS NULL THEN u.u_name ELSE coalesce(u.u_name, s.name) END AS name,
       CASE WHEN s.id IS NULL THEN u.u_location ELSE coalesce(u.u_location, s.location) END AS location,
       CASE WHEN s.id IS NULL THEN u.u_status ELSE s.status END AS status,
       timezone('UTC', CASE WHEN s.id IS NULL THEN u.u_installed_at ELSE s.installed_at END) AS installed_at,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN u.site_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS source
FROM sites s FULL OUTER JOIN u ON s.id = u.site_id
WHERE s.id IS NOT NULL OR (u.u_name IS NOT NULL AND u.u_location IS NOT NULL)
