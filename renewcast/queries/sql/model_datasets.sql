-- uses: labelled_features
SELECT account_id, period_no, start_ts, end_ts, status,
       CASE WHEN label IS NULL THEN 'scoring' ELSE 'training' END AS dataset, label,
       {{each features: coalesce(($name - min($name) OVER ())
                                 / nullif(max($name) OVER () - min($name) OVER (), 0), 0) AS $name}}
FROM labelled_features
