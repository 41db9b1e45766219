SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) AS rn
    FROM payroll_details
) WHERE rn = 1
