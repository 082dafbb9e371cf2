-- uses: clean_deals
SELECT account_id, activated::DATE AS start_day, count(*) AS n_rows,
       count(DISTINCT deal_id) AS n_deal_ids,
       string_agg(DISTINCT membership_type, '|' ORDER BY membership_type) AS membership_types,
       min(term_months) AS min_term, max(term_months) AS max_term
FROM clean_deals WHERE activated IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
