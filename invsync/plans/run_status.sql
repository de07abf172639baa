-- Final status of each run from its error, stop request and per-object errored counters.
WITH parsed AS (
    SELECT job_id, mapping, started_at, finished_at, error, stop_requested,
        CASE WHEN json_valid(summary) AND json_type(summary::JSON) = 'OBJECT' THEN summary::JSON END AS s
    FROM job_runs
),
entries AS (
    SELECT job_id, s, unnest(json_keys(s)) AS k FROM parsed WHERE s IS NOT NULL
),
vals AS (
    SELECT job_id, json_extract_string(s -> k, '$.errored') AS e FROM entries
),
errs AS (
    SELECT job_id,
        sum(CASE WHEN regexp_full_match(e, '-?[0-9]+') THEN CAST(e AS BIGINT) ELSE 0 END) AS total,
        bool_or(CASE WHEN regexp_full_match(e, '-?[0-9]+') THEN CAST(e AS BIGINT) > 0 ELSE false END) AS any_err
    FROM vals GROUP BY job_id
)
SELECT p.job_id, p.mapping,
    CASE WHEN p.started_at IS NULL THEN 'queued'
         WHEN p.finished_at IS NULL THEN 'running'
         WHEN p.error IS NOT NULL AND regexp_replace(p.error, '^\s+|\s+$', '', 'g') <> '' THEN 'failed'
         WHEN coalesce(p.stop_requested, false) THEN 'stopped'
         WHEN coalesce(e.any_err, false) THEN 'partial'
         ELSE 'success' END AS status,
    CAST(coalesce(e.total, 0) AS BIGINT) AS errored_rows
FROM parsed p LEFT JOIN errs e USING (job_id)
