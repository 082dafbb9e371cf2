-- The raw deals that pass screening and had begun a year before the reporting date.
-- uses: screened_deals
SELECT {{each deal_columns: $name}}
FROM screened_deals WHERE reason IS NULL AND {{date activated}} <= TIMESTAMP '2022-06-15'
