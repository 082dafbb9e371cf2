-- uses: prepare_periods, prepare_activity
SELECT p.account_id, period_no, count(*) AS n_rows, max(matched) AS last_matched,
       {{each measures: if('$name' LIKE '%avg%', avg($name), sum($name)) AS $name}}
FROM prepare_periods p
JOIN prepare_activity a ON a.account_id = p.account_id AND matched BETWEEN start_ts AND end_ts
GROUP BY ALL
