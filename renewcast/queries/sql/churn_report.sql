-- uses: scores
SELECT account_id, period_no, start_ts AS deal_activated_date, end_ts AS deal_expire_date,
       status AS current_status,
       if(z > 0, 'Most likely to renew/upgrade', 'possible churn') AS prediction,
       1 / (1 + exp(z)) AS churn_likelihood, 1 / (1 + exp(-z)) AS renew_likelihood
FROM scores WHERE is_latest AND dataset = 'scoring'
