-- Loaded fact rows and amounts per fact table and status (domain, source id); rows whose
-- status is null or unknown fall in one group per table with a null status.
WITH facts AS (
    SELECT 'PayrollDetails' AS table_name, PayBillStatusID, Amount FROM PayrollDetails
    UNION ALL
    SELECT 'OtherPayments_Pay', PayBillStatusID, Amount FROM OtherPayments_Pay
    UNION ALL
    SELECT 'OtherPayments_Bill', PayBillStatusID, Amount FROM OtherPayments_Bill
)
SELECT f.table_name, s.PayBillStatusTypeID, s.PayBillSourceStatusID, MAX(s.StatusName) AS StatusName,
       COUNT(*) AS line_count, CAST(SUM(f.Amount) AS DECIMAL(28, 2)) AS amount
FROM facts f
LEFT JOIN Statuses s ON CAST(f.PayBillStatusID AS INTEGER) = s.PayBillStatusID
GROUP BY f.table_name, s.PayBillStatusTypeID, s.PayBillSourceStatusID
