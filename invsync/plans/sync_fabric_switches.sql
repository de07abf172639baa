-- Fabric switches merged into devices by (name, site), one outcome per switch record.
WITH copies AS (
    SELECT source_url, collection, page, fetched_at, body
    FROM landed_pages
    WHERE collection = 'switches' AND status_code = 200 AND json_valid(body)
),
pages AS (
    SELECT source_url, page, body::JSON AS j
    FROM copies
    QUALIFY row_number() OVER (PARTITION BY source_url, collection, page ORDER BY fetched_at DESC, md5(body) DESC) = 1
),
lists AS (
    SELECT source_url, page, CASE
        WHEN json_type(j) = 'ARRAY' THEN j
        WHEN json_type(j -> 'DATA') = 'ARRAY' THEN j -> 'DATA'
        WHEN json_type(j -> 'response') = 'ARRAY' THEN j -> 'response'
        WHEN json_type(j -> 'nodeList') = 'ARRAY' THEN j -> 'nodeList'
        WHEN json_type(j -> 'value') = 'ARRAY' THEN j -> 'value'
        WHEN json_type(j -> 'items') = 'ARRAY' THEN j -> 'items'
        WHEN json_type(j -> 'results') = 'ARRAY' THEN j -> 'results'
        WHEN json_type(j -> 'data') = 'ARRAY' THEN j -> 'data'
        WHEN json_type(j -> 'records') = 'ARRAY' THEN j -> 'records'
        WHEN json_type(j) = 'OBJECT' THEN json_array(j)
    END AS arr
    FROM pages
),
positions AS (
    SELECT source_url, page, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos FROM lists WHERE arr IS NOT NULL
),
recs AS (
    SELECT source_url, page, CAST(pos AS INTEGER) AS pos, json_extract(arr, '$[' || pos || ']') AS rec FROM positions
),
desired AS (
    SELECT source_url, page, pos,
        CASE WHEN substr(split_part(coalesce(rec ->> 'hostName', ''), '.', 1), 1, 64) = '' THEN 'Unknown'
             ELSE substr(split_part(coalesce(rec ->> 'hostName', ''), '.', 1), 1, 64) END AS name,
        CASE WHEN coalesce(rec ->> 'fabricName', '') = '' THEN 'Unknown' ELSE rec ->> 'fabricName' END AS site,
        CASE WHEN (rec ->> 'serialNumber' IS NULL OR regexp_replace(rec ->> 'serialNumber', '^\s+|\s+$', '', 'g') = '') THEN NULL ELSE upper(rec ->> 'serialNumber') END AS serial,
        CASE WHEN lower(coalesce(rec ->> 'status', '')) IN ('alive', 'ok') THEN 'active' ELSE 'offline' END AS status,
        CASE WHEN coalesce(rec ->> 'switchRole', '') = '' THEN 'Network Device'
             ELSE array_to_string(list_transform(regexp_extract_all(lower(replace(rec ->> 'switchRole', '_', ' ')), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || x[2:]), '') END AS role
    FROM recs
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, site ORDER BY source_url DESC, page DESC, pos DESC) AS rn FROM desired
),
stored AS (
    SELECT name, site, count(*) AS n, max(serial) AS s_serial, max(status) AS s_status, max(role) AS s_role
    FROM inv_devices WHERE name IS NOT NULL AND site IS NOT NULL GROUP BY name, site
)
SELECT r.source_url, r.page, r.pos, r.name, r.site,
    CASE WHEN r.rn > 1 THEN 'skipped' WHEN s.n >= 2 THEN 'error' WHEN s.n IS NULL THEN 'created'
         WHEN (r.serial IS NOT NULL AND r.serial IS DISTINCT FROM s.s_serial)
           OR (r.status IS NOT NULL AND r.status IS DISTINCT FROM s.s_status)
           OR (r.role IS NOT NULL AND r.role IS DISTINCT FROM s.s_role) THEN 'updated'
         ELSE 'noop' END AS outcome
FROM ranked r LEFT JOIN stored s ON s.name = r.name AND s.site = r.site
