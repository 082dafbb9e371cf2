-- uses: prepare_activity
SELECT account_id, date_trunc('month', matched)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (exported_at > date_trunc('month', matched) + INTERVAL 1 MONTH) AS n_late,
       {{each measures: if('$name' LIKE '%avg%', avg($name), sum($name)) AS $name}}
FROM prepare_activity WHERE account_id IS NOT NULL AND matched IS NOT NULL GROUP BY ALL
