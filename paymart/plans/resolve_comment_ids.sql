-- Current fact lines with the SHA-256 of their kept comment text and the comment
-- dictionary's id for it; the dictionary is numbered in digest order, texts over 888
-- characters left out.
WITH pooled AS (
    SELECT Comments FROM payroll_details WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
    UNION ALL
    SELECT Comments FROM other_payments WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
), dictionary AS (
    SELECT row_number() OVER (ORDER BY Hashed_Comments) AS id, Hashed_Comments
    FROM (SELECT DISTINCT Comments, unhex(sha256(Comments)) AS Hashed_Comments FROM pooled
          WHERE length(Comments) <= 888)
), cur AS (
    SELECT 'payroll_details' AS source_table, PayrollDetailsID AS source_id, Comments
    FROM payroll_details
    QUALIFY row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) = 1
    UNION ALL
    SELECT 'other_payments', OtherPaymentID, Comments
    FROM other_payments
    QUALIFY row_number() OVER (PARTITION BY OtherPaymentID ORDER BY SourceModifiedDate DESC) = 1
), keyed AS (
    SELECT source_table, source_id,
           CASE WHEN Comments IS NOT NULL AND rtrim(Comments, ' ') <> '' THEN unhex(sha256(Comments)) END AS Hashed_Comments
    FROM cur
)
SELECT k.source_table, CAST(k.source_id AS BIGINT) AS source_id, k.Hashed_Comments,
       CAST(d.id AS INTEGER) AS PayBillCommentID
FROM keyed k
LEFT JOIN dictionary d ON k.Hashed_Comments = d.Hashed_Comments
