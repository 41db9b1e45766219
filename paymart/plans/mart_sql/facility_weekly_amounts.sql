-- Hours and amounts per facility and shift week over the loaded, non-deleted, non-test lines
-- of the three fact tables; the week is the stored calendar week containing the shift date.
WITH facts AS (
    SELECT 'PayrollDetails' AS table_name, TimeCardID, Quantity, Amount, ShiftDate
    FROM PayrollDetails WHERE NOT COALESCE(IsDeleted, false) AND NOT COALESCE(TestFlag, false)
    UNION ALL
    SELECT 'OtherPayments_Pay', TimeCardID, NULL, Amount, ShiftDate
    FROM OtherPayments_Pay WHERE NOT COALESCE(IsDeleted, false) AND NOT COALESCE(TestFlag, false)
    UNION ALL
    SELECT 'OtherPayments_Bill', TimeCardID, NULL, Amount, ShiftDate
    FROM OtherPayments_Bill WHERE NOT COALESCE(IsDeleted, false) AND NOT COALESCE(TestFlag, false)
),
weeks AS (
    SELECT PayrollWorkWeeksDatesID, WorkWeekFromDate, WorkWeekToDate FROM WorkWeeks
    WHERE WorkWeekFromDate IS NOT NULL AND WorkWeekToDate IS NOT NULL
),
per_facility AS (
    SELECT t.FacilityID, w.PayrollWorkWeeksDatesID,
           CAST(COALESCE(SUM(CASE WHEN f.table_name = 'PayrollDetails' THEN f.Quantity END), 0) AS DECIMAL(28, 2)) AS hours,
           CAST(COALESCE(SUM(CASE WHEN f.table_name <> 'OtherPayments_Bill' THEN f.Amount END), 0) AS DECIMAL(28, 2)) AS pay_amount,
           CAST(COALESCE(SUM(CASE WHEN f.table_name = 'OtherPayments_Bill' THEN f.Amount END), 0) AS DECIMAL(28, 2)) AS bill_amount,
           COUNT(*) AS line_count
    FROM facts f
    LEFT JOIN weeks w ON f.ShiftDate BETWEEN w.WorkWeekFromDate AND w.WorkWeekToDate
    LEFT JOIN Timecards t ON f.TimeCardID = t.TimecardID
    GROUP BY t.FacilityID, w.PayrollWorkWeeksDatesID
)
SELECT CAST(p.FacilityID AS INTEGER) AS FacilityID, CAST(p.PayrollWorkWeeksDatesID AS INTEGER) AS PayrollWorkWeeksDatesID,
       fa.FacilityName, p.hours, p.pay_amount, p.bill_amount, p.line_count
FROM per_facility p
LEFT JOIN facilities fa ON CAST(p.FacilityID AS BIGINT) = fa.FacilityID
