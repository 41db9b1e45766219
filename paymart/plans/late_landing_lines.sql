-- arg_max_null: the current version's ShiftDate even when it is null (such ids are left out).
WITH per_id AS (
    SELECT 'payroll_details' AS source_table, PayrollDetailsID AS id,
           arg_max_null(ShiftDate, SourceModifiedDate) AS shift, min(BronzeCreatedDate) AS first_landed,
           count(DISTINCT SourceModifiedDate) AS versions
    FROM payroll_details GROUP BY PayrollDetailsID
    UNION ALL
    SELECT 'other_payments', OtherPaymentID, arg_max_null(ShiftDate, SourceModifiedDate),
           min(BronzeCreatedDate), count(DISTINCT SourceModifiedDate)
    FROM other_payments GROUP BY OtherPaymentID
)
SELECT source_table,
       CAST(date_trunc('month', shift) AS DATE) AS shift_month,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(CASE WHEN first_landed - shift > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_count,
       CAST(max(first_landed - shift) AS INTEGER) AS max_lag_days,
       CAST(sum(CASE WHEN versions > 1 THEN 1 ELSE 0 END) AS BIGINT) AS later_versions
FROM per_id
WHERE shift IS NOT NULL
GROUP BY source_table, date_trunc('month', shift)
