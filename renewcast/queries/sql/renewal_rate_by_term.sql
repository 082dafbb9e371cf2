-- uses: prepare_periods
SELECT year(end_ts) || 'Q' || quarter(end_ts) AS end_quarter, term_band, count(*) AS n_periods,
       count(*) FILTER (status = 'Renewal') AS n_renewed,
       count(*) FILTER (status = 'expired, with 3 months grace period') AS n_churned,
       count(*) FILTER (status = 'expired') AS n_in_grace,
       count(*) FILTER (status = 'active') AS n_active,
       n_renewed / nullif(n_renewed + n_churned, 0) AS renewal_rate
FROM prepare_periods GROUP BY end_quarter, term_band
