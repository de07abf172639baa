-- One device row per walked host from the latest system-group values.
WITH latest AS (
    SELECT host, oid, value FROM oid_walk
    WHERE oid IN ('1.3.6.1.2.1.1.1.0', '1.3.6.1.2.1.1.2.0', '1.3.6.1.2.1.1.4.0', '1.3.6.1.2.1.1.5.0', '1.3.6.1.2.1.1.6.0')
    QUALIFY row_number() OVER (PARTITION BY host, oid ORDER BY walked_at DESC, value DESC) = 1
),
hosts AS (SELECT DISTINCT host FROM oid_walk),
pivoted AS (
    SELECT h.host,
        max(CASE WHEN oid = '1.3.6.1.2.1.1.1.0' THEN value END) AS sys_descr,
        max(CASE WHEN oid = '1.3.6.1.2.1.1.2.0' THEN value END) AS sys_object_id,
        max(CASE WHEN oid = '1.3.6.1.2.1.1.4.0' THEN value END) AS sys_contact,
        max(CASE WHEN oid = '1.3.6.1.2.1.1.5.0' THEN value END) AS sys_name,
        max(CASE WHEN oid = '1.3.6.1.2.1.1.6.0' THEN value END) AS sys_location
    FROM hosts h LEFT JOIN latest l ON l.host = h.host
    GROUP BY h.host
)
SELECT host, sys_descr, sys_object_id, sys_contact, sys_name, sys_location,
    CASE WHEN sys_name IS NOT NULL AND regexp_replace(sys_name, '^\s+|\s+$', '', 'g') <> ''
         THEN regexp_replace(sys_name, '^\s+|\s+$', '', 'g') ELSE host END AS name
FROM pivoted
