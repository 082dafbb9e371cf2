-- uses: screened_deals
SELECT deal_id, account_id, opportunity_id, deal_name, activated, membership_type,
       membership_length, installments, area_1, reason
FROM screened_deals WHERE reason IS NOT NULL
