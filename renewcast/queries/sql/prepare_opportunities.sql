-- uses: dated_opportunities
SELECT opportunity_id, contact_id, account_id, stage, coalesce(lead_source, 'SELF GEN') AS lead_source,
       CASE WHEN stage = 'Deal' THEN 'Deal'
            WHEN meeting_set IS NOT NULL THEN 'Enrollment Meeting Set'
            WHEN review_completed IS NOT NULL THEN 'Case Review Completed'
            WHEN review_set IS NOT NULL THEN 'Case Review Set'
            ELSE 'Opportunity Created'
       END AS dropoff_stage,
       {{each opportunity_dates: $name}},
       year(created)::INT AS created_year, quarter(created)::INT AS created_quarter,
       month(created)::INT AS created_month, year(created) || 'Q' || quarter(created) AS quarter_label,
       missing_ratio
FROM dated_opportunities WHERE stage IN ('Deal', 'No Deal')
