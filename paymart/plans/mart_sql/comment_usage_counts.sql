-- For every stored comment, how many loaded rows of each fact table use it.
WITH uses AS (
    SELECT PayBillCommentID, 1 AS a, 0 AS b, 0 AS c FROM PayrollDetails WHERE PayBillCommentID IS NOT NULL
    UNION ALL
    SELECT PayBillCommentID, 0, 1, 0 FROM OtherPayments_Pay WHERE PayBillCommentID IS NOT NULL
    UNION ALL
    SELECT PayBillCommentID, 0, 0, 1 FROM OtherPayments_Bill WHERE PayBillCommentID IS NOT NULL
)
SELECT d.Comments,
       CAST(COALESCE(SUM(u.a), 0) AS BIGINT) AS payroll_rows,
       CAST(COALESCE(SUM(u.b), 0) AS BIGINT) AS pay_rows,
       CAST(COALESCE(SUM(u.c), 0) AS BIGINT) AS bill_rows,
       CAST(COALESCE(SUM(u.a + u.b + u.c), 0) AS BIGINT) AS total_rows
FROM Comments d
LEFT JOIN uses u ON u.PayBillCommentID = d.PayBillCommentID
GROUP BY d.PayBillCommentID, d.Comments
