-- uses: updated_periods
SELECT account_id, period_no, deal_id, start_ts, end_ts, status,
       count(*) OVER (PARTITION BY account_id) AS n_periods
FROM updated_periods QUALIFY period_no = max(period_no) OVER (PARTITION BY account_id)
