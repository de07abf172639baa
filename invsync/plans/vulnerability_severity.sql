-- Grade of each distinct finding row: severity, vulnerability id and score.
WITH f AS (SELECT DISTINCT * FROM scan_findings)
SELECT asset_id, plugin_id,
    CASE WHEN lower(risk_factor) IN ('critical', 'high', 'medium', 'low', 'info') THEN lower(risk_factor)
         WHEN lower(risk_factor) = 'none' THEN 'info'
         ELSE coalesce(['info', 'low', 'medium', 'high', 'critical'][
             list_max(list_transform(list_filter(counts_by_severity, lambda x: x['count'] > 0 AND x['level'] BETWEEN 0 AND 4), lambda x: x['level'])) + 1
         ], 'info') END AS severity,
    coalesce(cve[1], 'NESSUS-' || CAST(plugin_id AS VARCHAR)) AS cve_id,
    CASE WHEN cvss_base_score IS NOT NULL AND cvss_base_score <> 0 THEN cvss_base_score ELSE cvss3_base_score END AS cvss_score
FROM f
