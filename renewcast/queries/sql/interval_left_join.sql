-- uses: prepare_periods, prepare_opportunities
SELECT p.account_id, period_no, start_ts, end_ts, status, opportunity_id, created, lead_source,
       dropoff_stage, created = start_ts OR created = end_ts AS on_boundary
FROM prepare_periods p
LEFT JOIN prepare_opportunities o ON o.account_id = p.account_id AND created BETWEEN start_ts AND end_ts
