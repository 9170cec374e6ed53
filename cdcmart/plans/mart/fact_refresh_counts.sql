SELECT load_ts,
       count(*) FILTER (old IS NOT NULL AND old <> new) AS rows_deleted,
       count(*) FILTER (old IS DISTINCT FROM new) AS rows_inserted,
       count(new) AS fact_rows,
       CAST(coalesce(sum(new.word_count), 0) AS BIGINT) AS total_count
FROM all_loads LEFT JOIN fact_by_load USING (load_ts)
GROUP BY load_ts
