-- Per timecard id of the loaded, non-deleted fact lines: payroll lines, hours, lunch and
-- amounts per table, and whether the timecard is stored.
WITH facts AS (
    SELECT 'PayrollDetails' AS table_name, TimeCardID, Quantity, Lunch, Amount FROM PayrollDetails
    WHERE NOT COALESCE(IsDeleted, false)
    UNION ALL
    SELECT 'OtherPayments_Pay', TimeCardID, NULL, NULL, Amount FROM OtherPayments_Pay WHERE NOT COALESCE(IsDeleted, false)
    UNION ALL
    SELECT 'OtherPayments_Bill', TimeCardID, NULL, NULL, Amount FROM OtherPayments_Bill WHERE NOT COALESCE(IsDeleted, false)
)
SELECT CAST(f.TimeCardID AS INTEGER) AS TimeCardID,
       CAST(SUM(CASE WHEN f.table_name = 'PayrollDetails' THEN 1 ELSE 0 END) AS BIGINT) AS payroll_lines,
       CAST(COALESCE(SUM(CASE WHEN f.table_name = 'PayrollDetails' THEN f.Quantity END), 0) AS DECIMAL(28, 2)) AS hours,
       CAST(COALESCE(SUM(CASE WHEN f.table_name = 'PayrollDetails' THEN f.Lunch END), 0) AS DECIMAL(28, 2)) AS lunch,
       CAST(COALESCE(SUM(CASE WHEN f.table_name = 'PayrollDetails' THEN f.Amount END), 0) AS DECIMAL(28, 2)) AS payroll_amount,
       CAST(COALESCE(SUM(CASE WHEN f.table_name = 'OtherPayments_Pay' THEN f.Amount END), 0) AS DECIMAL(28, 2)) AS other_pay_amount,
       CAST(COALESCE(SUM(CASE WHEN f.table_name = 'OtherPayments_Bill' THEN f.Amount END), 0) AS DECIMAL(28, 2)) AS bill_amount,
       f.TimeCardID IN (SELECT TimecardID FROM Timecards WHERE TimecardID IS NOT NULL) AND f.TimeCardID IS NOT NULL AS known
FROM facts f
GROUP BY f.TimeCardID
