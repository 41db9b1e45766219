WITH pooled AS (
    SELECT Comments FROM payroll_details WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
    UNION ALL
    SELECT Comments FROM other_payments WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
)
SELECT Comments,
       unhex(sha256(Comments)) AS Hashed_Comments,
       CAST(length(Comments) AS INTEGER) AS char_length,
       CAST(count(*) AS BIGINT) AS occurrences
FROM pooled
GROUP BY Comments
