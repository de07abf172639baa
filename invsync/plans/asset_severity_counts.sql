-- Severity totals per scanned asset with a non-blank id.
SELECT source_url, id AS asset_id,
    CAST(coalesce(list_sum(list_transform(list_filter(severities, lambda x: x['level'] = 4), lambda x: coalesce(x['count'], 0))), 0) AS BIGINT) AS critical,
    CAST(coalesce(list_sum(list_transform(list_filter(severities, lambda x: x['level'] = 3), lambda x: coalesce(x['count'], 0))), 0) AS BIGINT) AS high,
    CAST(coalesce(list_sum(list_transform(list_filter(severities, lambda x: x['level'] = 2), lambda x: coalesce(x['count'], 0))), 0) AS BIGINT) AS medium,
    CAST(coalesce(list_sum(list_transform(list_filter(severities, lambda x: x['level'] = 1), lambda x: coalesce(x['count'], 0))), 0) AS BIGINT) AS low
FROM scan_assets
WHERE id IS NOT NULL AND regexp_replace(id, '^\s+|\s+$', '', 'g') <> ''
