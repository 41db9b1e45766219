-- Pay and bill amounts of non-deleted loaded lines per timecard week and record type, with
-- the record type's pay, bill and intercompany flags.
WITH facts AS (
    SELECT 'pay' AS side, TimeCardID, Amount FROM PayrollDetails WHERE NOT COALESCE(IsDeleted, false)
    UNION ALL
    SELECT 'pay', TimeCardID, Amount FROM OtherPayments_Pay WHERE NOT COALESCE(IsDeleted, false)
    UNION ALL
    SELECT 'bill', TimeCardID, Amount FROM OtherPayments_Bill WHERE NOT COALESCE(IsDeleted, false)
),
per_type AS (
    SELECT t.PayrollWorkWeekDatesID, t.PayBillRecordTypeID,
           CAST(COALESCE(SUM(CASE WHEN f.side = 'pay' THEN f.Amount END), 0) AS DECIMAL(28, 2)) AS pay_amount,
           CAST(COALESCE(SUM(CASE WHEN f.side = 'bill' THEN f.Amount END), 0) AS DECIMAL(28, 2)) AS bill_amount
    FROM facts f
    LEFT JOIN Timecards t ON f.TimeCardID = t.TimecardID
    GROUP BY t.PayrollWorkWeekDatesID, t.PayBillRecordTypeID
)
SELECT CAST(p.PayrollWorkWeekDatesID AS INTEGER) AS PayrollWorkWeekDatesID,
       CAST(p.PayBillRecordTypeID AS SMALLINT) AS PayBillRecordTypeID,
       r.IsPay, r.IsBill, r.IsIntercompany, p.pay_amount, p.bill_amount
FROM per_type p
LEFT JOIN RecordTypes r ON p.PayBillRecordTypeID = r.PayBillRecordTypeID
