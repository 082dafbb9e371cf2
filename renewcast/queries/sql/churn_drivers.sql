-- uses: churn_report
WITH effects AS (
    SELECT account_id, period_no, feature, scaled_value,
           weight * (scaled_value - avg(scaled_value) OVER (PARTITION BY feature)) AS contribution
    FROM scaled_cells JOIN finite_weights USING (feature) WHERE is_latest)
SELECT account_id, period_no,
       row_number() OVER (PARTITION BY account_id, period_no
                          ORDER BY round(contribution, 9), feature)::INT AS driver_rank,
       feature, scaled_value, contribution
FROM effects JOIN churn_report USING (account_id, period_no)
WHERE prediction = 'possible churn' AND contribution < -0.000001
QUALIFY driver_rank <= 3
