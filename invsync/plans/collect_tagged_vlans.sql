-- Per hypervisor host, its distinct valid VLAN ids ascending, as a tagged trunk list.
WITH copies AS (
    SELECT source_url, collection, page, fetched_at, body
    FROM landed_pages
    WHERE collection = 'portgroups' AND status_code = 200 AND json_valid(body)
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
)
SELECT rec ->> 'owner_id' AS host_id, 'tagged' AS mode,
    list_sort(list_distinct(list(TRY_CAST(rec ->> 'vlan_id' AS INTEGER)))) AS tagged_vlans
FROM recs
WHERE rec ->> 'owner_id' IS NOT NULL AND TRY_CAST(rec ->> 'vlan_id' AS INTEGER) BETWEEN 1 AND 4094
GROUP BY 1
