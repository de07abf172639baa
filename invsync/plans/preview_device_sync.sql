-- Campus device preview: one outcome per record of the latest usable copy of each landed page.
WITH copies AS (
    SELECT source_url, collection, page, fetched_at, body
    FROM landed_pages
    WHERE collection = 'campus_devices' AND status_code = 200 AND json_valid(body)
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
        substr(split_part(regexp_replace(rec ->> 'hostname', '^\s+|\s+$', '', 'g'), '.', 1), 1, 64) AS name,
        upper(regexp_replace(rec ->> 'serialNumber', '^\s+|\s+$', '', 'g')) AS serial,
        CASE WHEN coalesce(contains(rec ->> 'reachabilityStatus', 'Reachable'), false) THEN 'active' ELSE 'offline' END AS status
    FROM recs
),
flagged AS (
    SELECT *, (name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = ''
               OR serial IS NULL OR regexp_replace(serial, '^\s+|\s+$', '', 'g') = '') AS bad
    FROM desired
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bad, serial, name ORDER BY source_url DESC, page DESC, pos DESC) AS rn
    FROM flagged
),
stored AS (
    SELECT serial, name, count(*) AS n, max(status) AS s_status
    FROM inv_devices WHERE serial IS NOT NULL AND name IS NOT NULL GROUP BY serial, name
)
SELECT r.source_url, r.page, r.pos, r.name, r.serial,
    CASE WHEN r.bad THEN 'error' WHEN r.rn > 1 THEN 'skipped' WHEN s.n >= 2 THEN 'error'
         WHEN s.n IS NULL THEN 'would_create' WHEN s.s_status IS DISTINCT FROM r.status THEN 'would_update'
         ELSE 'would_noop' END AS outcome,
    CASE WHEN r.bad THEN 'missing_key' WHEN r.rn > 1 THEN 'superseded' WHEN s.n >= 2 THEN 'ambiguous' END AS reason
FROM ranked r LEFT JOIN stored s ON NOT r.bad AND s.serial = r.serial AND s.name = r.name
