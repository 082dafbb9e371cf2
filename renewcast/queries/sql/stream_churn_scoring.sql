-- uses: past_features, feature_table, finite_weights
WITH cells AS (
    SELECT * FROM (
        SELECT account_id, period_no, status, is_past, {{each features: $name::DOUBLE AS $name}}
        FROM (SELECT *, true AS is_past FROM past_features UNION ALL SELECT *, false FROM feature_table))
    UNPIVOT (x FOR feature IN ({{each features: $name}}))),
frozen AS (SELECT feature, min(x) AS low, max(x) AS high FROM cells WHERE is_past GROUP BY ALL),
latest AS (SELECT feature, weight FROM finite_weights WHERE is_latest),
scored AS (
    SELECT account_id, period_no, status, is_past,
           (SELECT coalesce(sum(weight), 0) FROM latest WHERE feature = 'intercept')
               + sum(coalesce(weight, 0) * (x - low) / if(high = low, 1, high - low)) AS z
    FROM cells JOIN frozen USING (feature) LEFT JOIN latest USING (feature)
    WHERE status IN ('expired', 'active') GROUP BY account_id, period_no, status, is_past)
SELECT account_id, period_no, status,
       if(min(z) FILTER (NOT is_past) > 0, 'Most likely to renew/upgrade', 'possible churn') AS prediction,
       1 / (1 + exp(min(z) FILTER (is_past))) AS churn_before,
       1 / (1 + exp(min(z) FILTER (NOT is_past))) AS churn_likelihood
FROM scored GROUP BY ALL
