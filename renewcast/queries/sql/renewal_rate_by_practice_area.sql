-- uses: prepare_periods
WITH areas AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS n_areas
    FROM (SELECT DISTINCT account_id, unnest([area_1, area_2, area_3, area_4, area_5]) AS area
          FROM screened_deals WHERE reason IS NULL)
    WHERE area IS NOT NULL)
SELECT area, CASE WHEN n_areas > 1 THEN 'Multiple' ELSE 'single' END AS area_type,
       count(DISTINCT account_id) AS n_accounts, count(*) AS n_periods,
       count(*) FILTER (status = 'Renewal') AS n_renewed,
       count(*) FILTER (status = 'expired, with 3 months grace period') AS n_churned,
       n_renewed / nullif(n_renewed + n_churned, 0) AS renewal_rate
FROM prepare_periods LEFT JOIN areas USING (account_id) GROUP BY area, area_type
