SELECT time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start, procedure_name,
       count(*) AS events, count(*) FILTER (message = 'Started') AS starts,
       count(*) FILTER (message = 'Procedure completed successfully') AS completions,
       count(*) FILTER (severity = 'ERROR') AS errors
FROM (SELECT DISTINCT * FROM log_events)
GROUP BY ALL
