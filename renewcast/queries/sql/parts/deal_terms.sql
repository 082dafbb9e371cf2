-- Raw deals with the text that states their term, and the term.
SELECT *, {{term term_text}} AS term_months
FROM (SELECT *,
             coalesce(membership_length IN
                 ('Other (see Description)', 'Other (see Deal Notes)', 'no value'), false)
                 AS used_installments,
             CASE WHEN used_installments THEN installments ELSE membership_length END AS term_text
      FROM deals)
