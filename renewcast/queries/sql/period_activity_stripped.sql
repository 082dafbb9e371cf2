-- uses: prepare_periods
WITH stripped AS (
    SELECT account_id, matched, {{date matched}} AS moment,
           {{each measures: regexp_replace(coalesce($name, '0'), '[^\pL\pN_]', '', 'g') AS $name}}
    FROM activity),
readable AS (
    SELECT account_id, moment, {{each measures: TRY_CAST($name AS DOUBLE) AS $name}}
    FROM stripped
    WHERE (matched IS NULL OR moment IS NOT NULL)
      AND list_bool_and([regexp_full_match(cell, '\d{1,18}') FOR cell IN [{{each measures: $name}}]]))
SELECT p.account_id, period_no, start_ts, end_ts, status, count(moment) AS n_rows,
       {{each measures: coalesce(if('$name' LIKE '%avg%', avg($name), sum($name)), 0) AS $name}}
FROM prepare_periods p
LEFT JOIN readable a ON a.account_id = p.account_id AND moment BETWEEN start_ts AND end_ts
GROUP BY ALL
