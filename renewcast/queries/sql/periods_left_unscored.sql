-- uses: prepare_periods, prepare_opportunities
SELECT account_id, period_no, start_ts, end_ts, status,
       CASE WHEN n_raw = 0 THEN 'no opportunity' WHEN n_closed = 0 THEN 'none closed'
            ELSE 'none dated' END AS reason,
       n_raw
FROM (SELECT *,
          (SELECT count(*) FROM opportunities o WHERE o.account_id = p.account_id) AS n_raw,
          (SELECT count(*) FROM prepare_opportunities o WHERE o.account_id = p.account_id) AS n_closed,
          (SELECT count(created) FROM prepare_opportunities o WHERE o.account_id = p.account_id) AS n_dated
      FROM prepare_periods p)
WHERE n_dated = 0
