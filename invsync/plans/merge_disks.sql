-- Virtual disks merged by (VM, disk name); snapshot suffixes are stripped before comparing.
WITH copies AS (
    SELECT source_url, collection, page, fetched_at, body
    FROM landed_pages
    WHERE collection = 'vm_disks' AND status_code = 200 AND json_valid(body)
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
        rec ->> 'vm_name' AS virtual_machine,
        rec ->> 'label' AS name,
        CAST(floor(TRY_CAST(rec ->> 'capacityInKB' AS DECIMAL(38, 6)) / 1024) AS BIGINT) AS size,
        regexp_replace(json_extract_string(rec, '$.backing.fileName'), '([^/\\]+)-[0-9]{6}(\.vmdk)\b', '\1\2', 'g') AS description
    FROM recs
),
flagged AS (
    SELECT *, ((virtual_machine IS NULL OR regexp_replace(virtual_machine, '^\s+|\s+$', '', 'g') = '') OR (name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '')) AS bad FROM desired
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bad, virtual_machine, name ORDER BY source_url DESC, page DESC, pos DESC) AS rn FROM flagged
),
stored AS (
    SELECT virtual_machine, name, count(*) AS n, max(size) AS s_size, max(description) AS s_description
    FROM inv_vdisks WHERE virtual_machine IS NOT NULL AND name IS NOT NULL GROUP BY virtual_machine, name
)
SELECT r.source_url, r.page, r.pos, r.virtual_machine, r.name, r.size, r.description,
    CASE WHEN r.bad THEN 'error' WHEN r.rn > 1 THEN 'skipped' WHEN s.n >= 2 THEN 'error' WHEN s.n IS NULL THEN 'created'
         WHEN r.size IS DISTINCT FROM s.s_size OR r.description IS DISTINCT FROM s.s_description THEN 'updated'
         ELSE 'noop' END AS outcome
FROM ranked r LEFT JOIN stored s ON NOT r.bad AND s.virtual_machine = r.virtual_machine AND s.name = r.name
