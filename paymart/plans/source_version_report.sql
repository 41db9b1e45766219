SELECT 'timecards' AS table_name, TimecardID AS source_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT SourceModifiedDate) AS BIGINT) AS version_count,
       count(*) > count(DISTINCT SourceModifiedDate) AS replayed,
       min(BronzeCreatedDate) AS first_landed, max(BronzeCreatedDate) AS last_landed,
       FALSE AS amount_changed
FROM timecards GROUP BY TimecardID HAVING count(*) > 1
UNION ALL
SELECT 'payroll_details', PayrollDetailsID, count(*), count(DISTINCT SourceModifiedDate),
       count(*) > count(DISTINCT SourceModifiedDate), min(BronzeCreatedDate), max(BronzeCreatedDate),
       count(DISTINCT Amount) + max(CASE WHEN Amount IS NULL THEN 1 ELSE 0 END) > 1
FROM payroll_details GROUP BY PayrollDetailsID HAVING count(*) > 1
UNION ALL
SELECT 'other_payments', OtherPaymentID, count(*), count(DISTINCT SourceModifiedDate),
       count(*) > count(DISTINCT SourceModifiedDate), min(BronzeCreatedDate), max(BronzeCreatedDate),
       count(DISTINCT Amount) + max(CASE WHEN Amount IS NULL THEN 1 ELSE 0 END) > 1
FROM other_payments GROUP BY OtherPaymentID HAVING count(*) > 1
