-- Every saved model's score z for every period.
-- uses: scaled_cells, finite_weights
WITH terms AS (
    SELECT model_id, is_latest, unnest([{{each features: '$name'}}]) AS feature, intercept
    FROM (SELECT model_id, is_latest,
                 coalesce(sum(weight) FILTER (feature = 'intercept'), 0) AS intercept
          FROM finite_weights GROUP BY ALL))
SELECT model_id, terms.is_latest, account_id, period_no, start_ts, end_ts, status, dataset, label,
       min(intercept) + sum(coalesce(weight, 0) * scaled_value) AS z
FROM scaled_cells JOIN terms USING (feature) LEFT JOIN finite_weights USING (model_id, feature)
GROUP BY ALL
