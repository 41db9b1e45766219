-- LineItemTypes built from empty: the distinct source rows that meet the declared lengths
-- and ranges (the rest go to the quarantine), numbered in (LineItemTypeID, PaymentTypeID,
-- description) order, nulls first.
WITH accepted AS (
    SELECT DISTINCT * FROM line_item_types
    WHERE PayBillLineTypeDescription IS NOT NULL AND length(PayBillLineTypeDescription) <= 100
      AND coalesce(length(BillCategory), 0) <= 50 AND coalesce(length(PayCategory), 0) <= 50
      AND coalesce(length(ContractSubType), 0) <= 50 AND coalesce(length(ExternalPaymentTypeName), 0) <= 50
      AND coalesce(length(DayforceXrefCode), 0) <= 20 AND coalesce(length(DayforceLocumsXrefCode), 0) <= 20
      AND coalesce(length(ContractSubTypeCode), 0) <= 20
      AND coalesce(LineItemTypeID BETWEEN -2147483648 AND 2147483647, TRUE)
      AND coalesce(PaymentTypeID BETWEEN -2147483648 AND 2147483647, TRUE)
      AND coalesce(PaymentTypeSortOrder BETWEEN -2147483648 AND 2147483647, TRUE)
      AND coalesce(ContractSubTypeId BETWEEN -2147483648 AND 2147483647, TRUE)
      AND coalesce(ExternalPaymentTypeNameId BETWEEN -2147483648 AND 2147483647, TRUE)
)
SELECT CAST(row_number() OVER (
           ORDER BY LineItemTypeID NULLS FIRST, PaymentTypeID NULLS FIRST, PayBillLineTypeDescription NULLS FIRST
       ) AS INTEGER) AS PayBillLineTypeID,
       PayBillLineTypeDescription,
       CAST(LineItemTypeID AS INTEGER) AS LineItemTypeID,
       IsLineItemType,
       CAST(PaymentTypeID AS INTEGER) AS PaymentTypeID,
       BillCategory, PayCategory, DayforceXrefCode, DayforceLocumsXrefCode,
       CAST(PaymentTypeSortOrder AS INTEGER) AS PaymentTypeSortOrder,
       PaymentTypeIsTaxable, PaymentTypeIsBillable, PaymentTypeIsPayable,
       CAST(ContractSubTypeId AS INTEGER) AS ContractSubTypeId,
       ContractSubType, ContractSubTypeCode,
       CAST(ExternalPaymentTypeNameId AS INTEGER) AS ExternalPaymentTypeNameId,
       ExternalPaymentTypeName
FROM accepted
