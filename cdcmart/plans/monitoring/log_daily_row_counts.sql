SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, deployment,
       rtrim(words[4], ':') AS target_table, words[2] AS action, count(*) AS statements,
       CAST(sum(CAST(words[5] AS BIGINT)) AS BIGINT) AS total_rows,
       max(CAST(words[5] AS BIGINT)) AS max_rows
FROM (SELECT DISTINCT *, string_split(message, ' ') AS words FROM log_events)
WHERE regexp_full_match(message, 'Rows (affected|deleted|inserted) for [A-Za-z0-9_]+: [0-9]{1,15}')
GROUP BY ALL
