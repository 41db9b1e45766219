WITH cards AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TimecardID ORDER BY SourceModifiedDate DESC) AS rn
                   FROM timecards) WHERE rn = 1
), weeks AS (
    SELECT DISTINCT CAST(FromDateTime AS DATE) AS f, CAST(ToDateTime AS DATE) AS t FROM payroll_work_week_dates
), lines AS (
    SELECT 'payroll_details' AS source_table, PayrollDetailsID AS source_id, TimeCardID, ShiftDate FROM (
        SELECT *, row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) AS rn
        FROM payroll_details) WHERE rn = 1
    UNION ALL
    SELECT 'other_payments', OtherPaymentID, TimeCardID, ShiftDate FROM (
        SELECT *, row_number() OVER (PARTITION BY OtherPaymentID ORDER BY SourceModifiedDate DESC) AS rn
        FROM other_payments) WHERE rn = 1
)
SELECT 'timecards' AS source_table, TimecardID AS source_id, TimecardID, 'not_calendar_week' AS problem
FROM cards c
WHERE NOT EXISTS (SELECT 1 FROM weeks w WHERE w.f = c.WorkWeekStartDate AND w.t = c.WorkWeekEndDate)
UNION ALL
SELECT l.source_table, l.source_id, l.TimeCardID, 'outside_timecard_week'
FROM lines l JOIN cards c ON l.TimeCardID = c.TimecardID
WHERE l.ShiftDate IS NOT NULL AND (l.ShiftDate < c.WorkWeekStartDate OR l.ShiftDate > c.WorkWeekEndDate)
