-- uses: prepare_periods, category_counts
SELECT p.account_id, period_no, start_ts, end_ts, status,
       {{each terms: count(created) FILTER (term_band = '$title') AS $name}},
       {{each sales: coalesce(sum($name), 0)::BIGINT AS $name}}
FROM prepare_periods p
LEFT JOIN category_counts c ON c.account_id = p.account_id AND created BETWEEN start_ts AND end_ts
WHERE p.account_id IN (SELECT account_id FROM category_counts)
GROUP BY ALL
