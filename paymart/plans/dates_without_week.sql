WITH lines AS (
    SELECT 'payroll_details' AS source_table, ShiftDate FROM (
        SELECT *, row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) AS rn
        FROM payroll_details) WHERE rn = 1
    UNION ALL
    SELECT 'other_payments', ShiftDate FROM (
        SELECT *, row_number() OVER (PARTITION BY OtherPaymentID ORDER BY SourceModifiedDate DESC) AS rn
        FROM other_payments) WHERE rn = 1
), weeks AS (
    SELECT CAST(FromDateTime AS DATE) AS f, CAST(ToDateTime AS DATE) AS t FROM payroll_work_week_dates
)
SELECT source_table, ShiftDate, CAST(count(*) AS BIGINT) AS line_count
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM weeks w WHERE l.ShiftDate BETWEEN w.f AND w.t)
GROUP BY source_table, ShiftDate
