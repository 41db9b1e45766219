-- Current fact lines with the line-type dimension's id and description: payroll lines match
-- on LineItemTypeID, other payments on PaymentTypeID.  The dimension holds the distinct
-- source rows that meet its declared lengths and ranges, numbered in
-- (LineItemTypeID, PaymentTypeID, description) order, nulls first.
WITH accepted AS (
    SELECT DISTINCT * FROM line_item_types
    WHERE PayBillLineTypeDescription IS NOT NULL AND length(PayBillLineTypeDescription) <= 100
      AND coalesce(length(BillCategory), 0) <= 50 AND coalesce(length(PayCategory), 0) <= 50
      AND coalesce(length(ContractSubType), 0) <= 50 AND coalesce(length(ExternalPaymentTypeName), 0) <= 50
      AND coalesce(length(DayforceXrefCode), 0) <= 20 AND coalesce(length(DayforceLocumsXrefCode), 0) <= 20
      AND coalesce(length(ContractSubTypeCode), 0) <= 20
      AND coalesce(LineItemTypeID BETWEEN -2147483648 AND 2147483647, TRUE)
      AND coalesce(PaymentTypeID BETWEEN -2147483648 AND 2147483647, TRUE)
), line_types AS (
    SELECT row_number() OVER (
               ORDER BY LineItemTypeID NULLS FIRST, PaymentTypeID NULLS FIRST, PayBillLineTypeDescription NULLS FIRST
           ) AS id,
           LineItemTypeID, PaymentTypeID, PayBillLineTypeDescription
    FROM accepted
), cur AS (
    SELECT 'payroll_details' AS source_table, PayrollDetailsID AS source_id, LineItemTypeID AS source_type_id
    FROM payroll_details
    QUALIFY row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) = 1
    UNION ALL
    SELECT 'other_payments', OtherPaymentID, PaymentTypeID
    FROM other_payments
    QUALIFY row_number() OVER (PARTITION BY OtherPaymentID ORDER BY SourceModifiedDate DESC) = 1
)
SELECT c.source_table, CAST(c.source_id AS BIGINT) AS source_id, c.source_type_id,
       CAST(t.id AS INTEGER) AS PayBillLineTypeID, t.PayBillLineTypeDescription
FROM cur c
LEFT JOIN line_types t
  ON (c.source_table = 'payroll_details' AND t.LineItemTypeID = c.source_type_id)
  OR (c.source_table = 'other_payments' AND t.PaymentTypeID = c.source_type_id)
