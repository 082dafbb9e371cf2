-- uses: clean_deals
SELECT deal_id, account_id, term_months,
       (edges[2] < term_months)::INT + (edges[3] < term_months)::INT
           + (edges[4] < term_months)::INT AS bin,
       edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge
FROM (SELECT *, quantile_cont(term_months::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges
      FROM clean_deals)
