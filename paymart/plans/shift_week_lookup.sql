WITH cur AS (
    SELECT PayrollDetailsID, ShiftDate FROM (
        SELECT *, row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) AS rn
        FROM payroll_details
    ) WHERE rn = 1
), weeks AS (
    SELECT Id, CAST(FromDateTime AS DATE) AS f, CAST(ToDateTime AS DATE) AS t FROM payroll_work_week_dates
)
SELECT c.PayrollDetailsID, c.ShiftDate, CAST(w.Id AS INTEGER) AS PayrollWorkWeeksDatesID
FROM cur c LEFT JOIN weeks w ON c.ShiftDate BETWEEN w.f AND w.t
