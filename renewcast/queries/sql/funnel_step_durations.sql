-- uses: prepare_opportunities
WITH steps AS (
    SELECT stage, lead_source,
           unnest(['review_set', 'review_completed', 'meeting_set', 'meeting_completed',
                   'disposition_date']) AS step,
           epoch(unnest([review_set - created, review_completed - review_set,
                         meeting_set - review_completed, meeting_completed - meeting_set,
                         disposition_date - meeting_completed])) / 86400 AS duration
    FROM prepare_opportunities)
SELECT stage, lead_source, step, count(*) AS n_rows, count(*) FILTER (duration < 0) AS n_backward,
       avg(duration) FILTER (duration >= 0) AS mean_days,
       quantile_cont(duration, 0.5) FILTER (duration >= 0) AS median_days,
       quantile_cont(duration, 0.9) FILTER (duration >= 0) AS p90_days
FROM steps WHERE duration IS NOT NULL GROUP BY ALL
