-- uses: deal_sequence
WITH member_months AS (
    SELECT DISTINCT account_id, moment
    FROM (SELECT *, unnest(generate_series(date_trunc('month', activated)::TIMESTAMP,
                                           TIMESTAMP '2023-06-01', INTERVAL 1 MONTH)) AS moment
          FROM deal_sequence)
    WHERE activated <= moment AND moment < due_ts),
counted AS (
    SELECT moment, count(account_id) AS n_members,
           count(account_id) FILTER (previous IS NULL) AS n_new,
           count(account_id) FILTER (previous < moment - INTERVAL 1 MONTH) AS n_returned
    FROM (SELECT unnest(generate_series(min(moment), TIMESTAMP '2023-06-01', INTERVAL 1 MONTH)) AS moment
          FROM member_months)
    LEFT JOIN (SELECT *, lag(moment) OVER (PARTITION BY account_id ORDER BY moment) AS previous
               FROM member_months) USING (moment)
    GROUP BY ALL)
SELECT moment::DATE AS month_start, n_members, n_new, n_returned,
       lag(n_members, 1, 0) OVER (ORDER BY moment) + n_new + n_returned - n_members AS n_left
FROM counted
