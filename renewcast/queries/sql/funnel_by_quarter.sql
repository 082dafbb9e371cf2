-- uses: prepare_opportunities
SELECT quarter_label, lead_source, count(*) AS n_closed, count(DISTINCT account_id) AS n_accounts,
       count(*) FILTER (dropoff_stage <> 'Opportunity Created') AS reached_review_set,
       count(*) FILTER (dropoff_stage NOT IN ('Opportunity Created', 'Case Review Set'))
           AS reached_review_completed,
       count(*) FILTER (dropoff_stage IN ('Enrollment Meeting Set', 'Deal')) AS reached_meeting_set,
       count(*) FILTER (stage = 'Deal') AS n_won, n_won / n_closed AS win_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter_label) AS quarter_share
FROM prepare_opportunities WHERE created IS NOT NULL GROUP BY quarter_label, lead_source
