SELECT table_name, lookup_id, trim(name, ' ') AS name, trim(country, ' ') AS country, trim(phone, ' ') AS phone
FROM current_lookups
WHERE name IS NOT NULL
