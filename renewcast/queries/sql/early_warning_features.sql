-- uses: prepare_periods, category_counts, prepare_activity
WITH cut AS (
    SELECT *, least(end_ts - INTERVAL 90 DAY, TIMESTAMP '2023-06-15') AS cutoff_ts FROM prepare_periods),
sold AS (
    SELECT p.account_id, period_no, {{each sales: sum($name)::BIGINT AS $name}}
    FROM cut p JOIN category_counts c
      ON c.account_id = p.account_id AND created >= start_ts AND created < cutoff_ts
    GROUP BY ALL),
used AS (
    SELECT p.account_id, period_no,
           {{each measures: if('$name' LIKE '%avg%', avg($name), sum($name)) AS $name}}
    FROM cut p JOIN prepare_activity a
      ON a.account_id = p.account_id AND matched >= start_ts AND matched < cutoff_ts
    GROUP BY ALL)
SELECT account_id, period_no, start_ts, end_ts, status, cutoff_ts,
       {{each terms: (term_band IS NOT DISTINCT FROM '$title')::BIGINT AS $name}},
       {{each sales: coalesce($name, 0) AS $name}},
       {{each measures: coalesce($name, 0) AS $name}}
FROM cut LEFT JOIN sold USING (account_id, period_no) LEFT JOIN used USING (account_id, period_no)
