WITH v AS (
    SELECT DISTINCT ON (PayrollDetailsID, SourceModifiedDate) * FROM payroll_details
), l AS (
    SELECT *, lag(Amount) OVER w AS old_amount, lag(IsDeleted) OVER w AS old_deleted,
           row_number() OVER w AS pos
    FROM v WINDOW w AS (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate)
)
SELECT PayrollDetailsID, SourceModifiedDate AS changed_at, BronzeCreatedDate AS landed,
       old_amount, Amount AS new_amount, old_deleted, IsDeleted AS new_deleted,
       CAST(BronzeCreatedDate - ShiftDate AS INTEGER) AS days_after_shift
FROM l
WHERE pos > 1 AND (Amount IS DISTINCT FROM old_amount OR IsDeleted IS DISTINCT FROM old_deleted)
