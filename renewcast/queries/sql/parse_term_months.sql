-- uses: deal_terms
SELECT used_installments, term_text, term_months, count(*) AS n_rows
FROM deal_terms WHERE opportunity_id IS NOT NULL GROUP BY ALL
