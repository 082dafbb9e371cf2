-- Clean deals in order within their account, each with the one after it.
-- uses: clean_deals
WITH numbered AS MATERIALIZED (
    SELECT *, activated + to_months(term_months) AS due_ts,
           row_number() OVER (PARTITION BY account_id ORDER BY activated NULLS LAST,
               deal_id NULLS LAST, term_months, membership_type)::INT AS deal_no
    FROM clean_deals)
SELECT d.*, n.membership_type AS next_type, n.activated AS next_activated, n.term_months AS next_term
FROM numbered d LEFT JOIN numbered n ON n.account_id = d.account_id AND n.deal_no = d.deal_no + 1
