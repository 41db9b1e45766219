SELECT * FROM (VALUES
    (1, 'TimeCard'), (2, 'Expenses'), (3, 'Invoice'), (4, 'Reverse Invoice'), (5, 'Manual')
) AS t(PayBillStatusTypeID, StatusType)
