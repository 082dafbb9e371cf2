-- uses: churn_report
SELECT date_trunc('month', deal_expire_date)::DATE AS expiry_month, count(*) AS n_open,
       count(*) FILTER (prediction = 'possible churn') AS n_warned,
       sum(churn_likelihood) AS expected_churn,
       sqrt(sum(churn_likelihood * renew_likelihood)) AS churn_std
FROM churn_report GROUP BY ALL
