-- uses: scores, prepare_activity
SELECT date_trunc('month', end_ts)::DATE AS expiry_month,
       row_number() OVER (PARTITION BY expiry_month ORDER BY round(z, 9), account_id, period_no)::INT
           AS risk_rank,
       account_id, period_no, end_ts AS deal_expire_date, 1 / (1 + exp(z)) AS churn_likelihood,
       (SELECT max(matched) FROM prepare_activity a WHERE a.account_id = s.account_id) AS last_matched
FROM scores s WHERE is_latest AND status = 'active'
QUALIFY risk_rank <= 20
