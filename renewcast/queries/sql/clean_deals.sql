-- uses: screened_deals
SELECT deal_id, account_id, opportunity_id, {{date activated}} AS activated,
       coalesce(membership_type, 'no value') AS membership_type, term_months,
       list_count([area_1, area_2, area_3, area_4, area_5])::INT AS area_count,
       CASE WHEN area_count > 1 THEN 'Multiple' ELSE 'single' END AS area_type
FROM screened_deals WHERE reason IS NULL
