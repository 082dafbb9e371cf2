-- uses: updated_periods, prepare_periods
SELECT later.*,
       CASE WHEN earlier.period_no IS NULL THEN 'added'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'same' ELSE 'changed' END AS change_kind
FROM updated_periods later LEFT JOIN prepare_periods earlier
  ON earlier.account_id = later.account_id AND earlier.period_no = later.period_no
