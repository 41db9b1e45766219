SELECT 'payroll_details' AS source_table, PayrollDetailsID AS source_id, SourceModifiedDate, Comments
FROM payroll_details
WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
UNION ALL
SELECT 'other_payments', OtherPaymentID, SourceModifiedDate, Comments
FROM other_payments
WHERE Comments IS NOT NULL AND rtrim(Comments, ' ') <> ''
