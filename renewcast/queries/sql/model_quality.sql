-- The AUC comes from the rank-sum formula.
-- uses: scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY round(z, 9))
              + (count(*) OVER (PARTITION BY model_id, round(z, 9)) - 1) / 2 AS mid_rank
    FROM scores WHERE dataset = 'training')
SELECT model_id, count(z) AS n_rows, avg(((z > 0)::INT = label)::INT) AS accuracy,
       avg(1 - label) FILTER (z <= 0) AS churn_precision,
       avg((z <= 0)::INT) FILTER (label = 0) AS churn_recall,
       avg(greatest(z, 0) - z * label + ln(1 + exp(-abs(z)))) AS log_loss,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM (SELECT DISTINCT model_id FROM model_weights) LEFT JOIN ranked USING (model_id)
GROUP BY ALL
