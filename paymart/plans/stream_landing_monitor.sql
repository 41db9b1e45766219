SELECT table_name, BronzeCreatedDate, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(DISTINCT source_id) AS BIGINT) AS distinct_ids,
       CAST(sum(n) - count(*) AS BIGINT) AS replayed_rows
FROM (
    SELECT 'timecards' AS table_name, BronzeCreatedDate, TimecardID AS source_id, SourceModifiedDate, count(*) AS n
    FROM timecards GROUP BY ALL
    UNION ALL
    SELECT 'payroll_details', BronzeCreatedDate, PayrollDetailsID, SourceModifiedDate, count(*)
    FROM payroll_details GROUP BY ALL
    UNION ALL
    SELECT 'other_payments', BronzeCreatedDate, OtherPaymentID, SourceModifiedDate, count(*)
    FROM other_payments GROUP BY ALL
)
GROUP BY table_name, BronzeCreatedDate
