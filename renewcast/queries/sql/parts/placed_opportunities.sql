-- Open and closed opportunities with their place in the funnel.
-- uses: dated_opportunities
SELECT *, review_set IS NOT NULL AS s, review_completed IS NOT NULL AS c, meeting_set IS NOT NULL AS e,
       CASE WHEN stage IN ('Deal', 'No Deal') THEN 'Closed' ELSE 'Ongoing' END AS closed_flag,
       CASE WHEN stage = 'Deal' THEN 'Deal'
            WHEN s AND NOT c AND NOT e THEN 'Case Review Set'
            WHEN s AND c AND NOT e THEN 'Case Review Completed'
            WHEN stage = 'No Deal' AND e THEN 'Enrollment Meeting Set'
            WHEN stage = 'No Deal' AND c THEN 'Case Review Completed'
            WHEN stage IN ('No Deal', 'Prospect or Lead') THEN 'Opportunity Created'
            WHEN stage IN ('Case Review Set', 'Case Review Completed', 'Enrollment Meeting Set')
                THEN stage
            ELSE 'Please Check'
       END AS dropoff_stage
FROM dated_opportunities
