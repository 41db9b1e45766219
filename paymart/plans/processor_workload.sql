WITH cur AS (
    SELECT ProcessedByUserID, ProcessedDate, Amount, 1 AS p, 0 AS o FROM (
        SELECT *, row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) AS rn
        FROM payroll_details) WHERE rn = 1 AND ProcessedDate IS NOT NULL
    UNION ALL
    SELECT ProcessedByUserID, ProcessedDate, Amount, 0, 1 FROM (
        SELECT *, row_number() OVER (PARTITION BY OtherPaymentID ORDER BY SourceModifiedDate DESC) AS rn
        FROM other_payments) WHERE rn = 1 AND ProcessedDate IS NOT NULL
)
SELECT lower(trim(ProcessedByUserID, ' ')) AS user_key,
       CAST(date_trunc('month', ProcessedDate) AS DATE) AS processed_month,
       CAST(sum(p) AS BIGINT) AS payroll_lines,
       CAST(sum(o) AS BIGINT) AS other_lines,
       CAST(round(coalesce(sum(Amount), 0), 2) AS DECIMAL(28,2)) AS amount
FROM cur
GROUP BY 1, 2
