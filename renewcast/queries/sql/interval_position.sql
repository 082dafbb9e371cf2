-- uses: prepare_periods, prepare_opportunities, prepare_activity
WITH dated_events AS (
    SELECT 'opportunity' AS event_kind, account_id, created AS moment, true AS found
    FROM prepare_opportunities
    UNION ALL
    SELECT 'activity', account_id, matched, true FROM prepare_activity)
SELECT account_id, period_no, event_kind,
       count(*) FILTER (moment < start_ts) AS n_before,
       count(*) FILTER (moment BETWEEN start_ts AND end_ts) AS n_within,
       count(*) FILTER (moment > end_ts) AS n_after,
       count(*) FILTER (found AND moment IS NULL) AS n_undated
FROM (SELECT *, unnest(['opportunity', 'activity']) AS event_kind FROM prepare_periods)
LEFT JOIN dated_events USING (account_id, event_kind)
GROUP BY ALL
