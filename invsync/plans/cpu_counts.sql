-- CPUs per monitored instance: distinct cpu labels of idle-mode CPU series.
SELECT element_at(labels, 'instance')[1] AS instance,
    CAST(count(DISTINCT element_at(labels, 'cpu')[1]) AS BIGINT) AS cpu_count
FROM metric_samples
WHERE name = 'node_cpu_seconds_total' AND element_at(labels, 'mode')[1] = 'idle'
    AND element_at(labels, 'instance')[1] <> ''
GROUP BY 1
