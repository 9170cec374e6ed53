SELECT call_id, min(deployment) AS deployment, min(procedure_name) AS procedure_name,
       min(event_ts) FILTER (message = 'Started') AS started_ts, max(event_ts) AS last_ts,
       (epoch_us(last_ts) - epoch_us(started_ts)) // 1000 AS duration_ms,
       CASE WHEN bool_or(severity = 'ERROR') THEN 'failed'
            WHEN bool_or(message = 'Procedure completed successfully') THEN 'succeeded'
            ELSE 'unfinished' END AS status,
       min(right(message, 5))
           FILTER (severity = 'ERROR' AND regexp_matches(message, 'SQLSTATE [0-9A-Z]{5}$'))
           AS sqlstate,
       count(*) AS events
FROM (SELECT DISTINCT * FROM log_events)
GROUP BY call_id
