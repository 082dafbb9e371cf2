-- Raw deals with the first reason to reject them.
-- uses: deal_terms
SELECT *, CASE
    WHEN opportunity_id IS NULL THEN 'footer'
    WHEN deal_name ILIKE '%waitlist%' AND activated IS NULL THEN 'waitlist'
    WHEN EXISTS (SELECT 1 FROM deals w
                 WHERE w.opportunity_id IS NOT NULL AND w.deal_name ILIKE '%waitlist%'
                   AND w.activated IS NULL AND w.deal_id IS NOT DISTINCT FROM d.deal_id)
        THEN 'waitlist id'
    WHEN list_count([deal_id, account_id, opportunity_id, activated, membership_type,
                     membership_length, installments, area_1]) <= 6 THEN 'incomplete'
    WHEN term_months IS NULL THEN 'no term'
    WHEN account_id IS NULL THEN 'no account'
END AS reason
FROM deal_terms d
