-- uses: labelled_features
WITH segmented AS (
    SELECT unnest([CASE label WHEN 1 THEN 'renewed' WHEN 0 THEN 'churned' ELSE 'scoring' END, 'all'])
               AS segment,
           {{each numeric: $name::DOUBLE AS $name}}
    FROM labelled_features)
SELECT segment, feature, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, avg((x = 0)::INT) AS zero_share
FROM segmented UNPIVOT (x FOR feature IN ({{each numeric: $name}}))
GROUP BY ALL
