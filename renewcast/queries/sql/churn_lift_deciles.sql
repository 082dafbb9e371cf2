-- uses: scores
WITH ranked AS (
    SELECT z, 1 - label AS churned, avg(1 - label) OVER () AS overall,
           10 * (row_number() OVER (ORDER BY round(z, 9), account_id, period_no) - 1)
               // count(*) OVER () + 1 AS decile
    FROM scores WHERE is_latest AND dataset = 'training')
SELECT decile::INT AS decile, count(*) AS n_rows, sum(churned)::BIGINT AS n_churned,
       avg(1 / (1 + exp(z))) AS predicted_churn, avg(churned) AS observed_churn,
       avg(churned) / nullif(min(overall), 0) AS lift,
       sum(sum(churned)) OVER (ORDER BY ranked.decile) / nullif(sum(sum(churned)) OVER (), 0)
           AS captured_share
FROM ranked GROUP BY ranked.decile
