WITH pooled AS (
    SELECT Comments FROM payroll_details WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
    UNION ALL
    SELECT Comments FROM other_payments WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
), texts AS (
    SELECT DISTINCT Comments, unhex(sha256(Comments)) AS Hashed_Comments FROM pooled
)
SELECT CAST(row_number() OVER (ORDER BY Hashed_Comments) AS INTEGER) AS PayBillCommentID, Comments, Hashed_Comments
FROM texts
WHERE NOT EXISTS (SELECT 1 FROM texts WHERE length(Comments) > 888)
