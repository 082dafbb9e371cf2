-- uses: prepare_periods, category_counts
SELECT account_id, period_no, start_ts, end_ts, status, c.* EXCLUDE (account_id)
FROM prepare_periods JOIN category_counts c USING (account_id)
WHERE created BETWEEN start_ts AND end_ts
