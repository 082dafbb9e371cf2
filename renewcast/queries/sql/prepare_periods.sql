-- uses: deal_sequence
SELECT account_id, deal_no AS period_no, deal_id, activated AS start_ts,
       coalesce(next_activated, due_ts) AS end_ts, term_months,
       CASE WHEN term_months <= 12 THEN 'Less than 1 year' WHEN term_months <= 18 THEN '1-2 years'
            WHEN term_months <= 36 THEN '2-3 years' WHEN term_months <= 60 THEN '3-5 years'
       END AS term_band,
       CASE WHEN next_type IN ('expired, with 3 months grace period', 'expired', 'active')
                THEN next_type
            WHEN next_type IS NOT NULL THEN 'Renewal'
            WHEN end_ts <= TIMESTAMP '2023-03-15' THEN 'expired, with 3 months grace period'
            WHEN end_ts <= TIMESTAMP '2023-06-15' THEN 'expired'
            ELSE 'active'
       END AS status
FROM deal_sequence WHERE activated IS NOT NULL AND next_type IS DISTINCT FROM 'no value'
