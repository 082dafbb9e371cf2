-- uses: prepare_periods, prepare_activity
SELECT s.*, a.* EXCLUDE (account_id)
FROM (
    SELECT account_id, start_ts, end_ts, count(*) AS n_periods,
        min(period_no) AS first_period_no, max(period_no) AS last_period_no
    FROM prepare_periods GROUP BY ALL) s
JOIN prepare_activity a ON a.account_id = s.account_id AND matched BETWEEN start_ts AND end_ts
