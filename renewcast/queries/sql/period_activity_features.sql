-- uses: prepare_periods, prepare_activity
SELECT p.account_id, period_no, start_ts, end_ts, status, count(matched) AS n_rows,
       {{each measures: coalesce(if('$name' LIKE '%avg%', avg($name), sum($name)), 0) AS $name}}
FROM prepare_periods p
LEFT JOIN prepare_activity a ON a.account_id = p.account_id AND matched BETWEEN start_ts AND end_ts
GROUP BY ALL
