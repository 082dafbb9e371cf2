-- uses: prepare_periods, prepare_activity
WITH stretches AS (
    SELECT *, end_ts - to_days(30 * window_no::INT) AS opens, opens + INTERVAL 30 DAY AS closes
    FROM (SELECT *, (status = 'Renewal')::INT AS label, unnest(range(1, 13)) AS window_no
          FROM prepare_periods WHERE status IN ('Renewal', 'expired, with 3 months grace period')))
SELECT label, window_no::INT AS window_no, count(DISTINCT (s.account_id, period_no)) AS n_periods,
       count(*) FILTER (matched IS NULL) AS n_silent,
       coalesce(sum(cases_matched), 0) / n_periods AS cases_per_period,
       coalesce(sum(responses), 0) / n_periods AS responses_per_period
FROM stretches s
LEFT JOIN prepare_activity a ON a.account_id = s.account_id AND matched > opens AND matched <= closes
WHERE opens >= start_ts GROUP BY label, s.window_no
