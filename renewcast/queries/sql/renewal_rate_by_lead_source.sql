-- uses: prepare_periods, prepare_opportunities
WITH credited AS (
    SELECT status, lead_source
    FROM prepare_periods p LEFT JOIN prepare_opportunities o
      ON o.account_id = p.account_id AND stage = 'Deal' AND created <= start_ts
    QUALIFY row_number() OVER (PARTITION BY p.account_id, period_no ORDER BY created DESC, lead_source) = 1)
SELECT lead_source, count(*) AS n_periods, count(*) FILTER (status = 'Renewal') AS n_renewed,
       count(*) FILTER (status = 'expired, with 3 months grace period') AS n_churned,
       n_renewed / nullif(n_renewed + n_churned, 0) AS renewal_rate
FROM credited GROUP BY lead_source
