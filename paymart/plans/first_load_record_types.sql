SELECT * FROM (VALUES
    (1, 'Payroll', 'TransactionType', TRUE, FALSE, FALSE),
    (2, 'Reverse Invoice', 'TransactionType', TRUE, FALSE, FALSE),
    (3, 'Invoice', 'TransactionType', FALSE, TRUE, FALSE),
    (4, 'Aya Payroll', 'TimecardType', TRUE, FALSE, TRUE),
    (5, 'Lotus Billing', 'TimecardType', FALSE, TRUE, TRUE),
    (6, 'Non-Intercompany', 'TimecardType', TRUE, TRUE, FALSE)
) AS t(PayBillRecordTypeID, PayBillRecordType, PayBillRecordTypeClass, IsPay, IsBill, IsIntercompany)
