-- uses: deal_sequence
SELECT moment::DATE AS as_of, account_id, deal_id, activated AS start_ts, due_ts AS end_ts,
       CASE WHEN due_ts <= moment - INTERVAL 3 MONTH THEN 'expired, with 3 months grace period'
            WHEN due_ts <= moment THEN 'expired' ELSE 'active' END AS status
FROM (SELECT *, unnest(generate_series(date_trunc('quarter', activated)::TIMESTAMP,
                                       TIMESTAMP '2023-04-01', INTERVAL 3 MONTH)) AS moment
      FROM deal_sequence)
WHERE activated <= moment
QUALIFY deal_no = max(deal_no) OVER (PARTITION BY account_id, moment)
