-- uses: deal_sequence
WITH anniversaries AS (
    SELECT *, joined + to_months(12 * years_since::INT) AS moment
    FROM (SELECT *, unnest(range(1, 2024 - year(joined))) AS years_since
          FROM (SELECT account_id, min(activated) AS joined FROM clean_deals GROUP BY ALL)))
SELECT year(joined) || 'Q' || quarter(joined) AS cohort, years_since::INT AS years_since,
       count(*) AS n_accounts, count(*) FILTER (covered) AS n_retained, avg(covered::INT) AS retention
FROM (SELECT *, EXISTS (SELECT 1 FROM deal_sequence d WHERE d.account_id = a.account_id
                        AND activated <= moment AND moment < due_ts) AS covered
      FROM anniversaries a WHERE moment <= TIMESTAMP '2023-06-15')
GROUP BY ALL
