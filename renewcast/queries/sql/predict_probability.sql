-- uses: scores
SELECT model_id, account_id, period_no, (z > 0)::INT AS prediction,
       1 / (1 + exp(z)) AS churn_likelihood, 1 / (1 + exp(-z)) AS renew_likelihood,
       if(z > 40, -z, -ln(1 + exp(z))) AS log_churn, if(z < -40, z, -ln(1 + exp(-z))) AS log_renew,
       (z > 0) = bool_or(z > 0 AND is_latest) OVER (PARTITION BY account_id, period_no)
           AS agrees_with_latest
FROM scores WHERE dataset = 'scoring'
