-- uses: prepare_periods, prepare_activity
SELECT account_id,
       CASE WHEN account_id IS NULL THEN 'no account' WHEN matched IS NULL THEN 'no date'
            WHEN first_start IS NULL THEN 'no period' WHEN matched < first_start THEN 'before first'
            WHEN matched > last_end THEN 'after last' ELSE 'between'
       END AS reason,
       count(*) AS n_rows, sum(cases_matched) AS cases_matched,
       min(matched) AS first_matched, max(matched) AS last_matched
FROM prepare_activity a
LEFT JOIN (SELECT account_id, min(start_ts) AS first_start, max(end_ts) AS last_end
           FROM prepare_periods GROUP BY ALL) USING (account_id)
WHERE NOT EXISTS (SELECT 1 FROM prepare_periods p
                  WHERE p.account_id = a.account_id AND matched BETWEEN start_ts AND end_ts)
GROUP BY ALL
