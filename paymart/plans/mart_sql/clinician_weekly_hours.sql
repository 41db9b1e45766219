-- Hours, lunch, lines and timecards per clinician and payroll week from loaded payroll lines
-- that are neither deleted nor excluded, through each line's stored timecard.
SELECT CAST(t.ClinicianID AS INTEGER) AS ClinicianID, CAST(t.PayrollWorkWeekDatesID AS INTEGER) AS PayrollWorkWeekDatesID,
       COUNT(DISTINCT p.TimeCardID) AS timecards, COUNT(*) AS lines,
       CAST(COALESCE(SUM(p.Quantity), 0) AS DECIMAL(28, 2)) AS hours,
       CAST(COALESCE(SUM(p.Lunch), 0) AS DECIMAL(28, 2)) AS lunch
FROM PayrollDetails p
JOIN Timecards t ON p.TimeCardID = t.TimecardID
WHERE NOT COALESCE(p.IsDeleted, false) AND NOT COALESCE(p.ExcludeFromPayBill, false) AND t.ClinicianID IS NOT NULL
GROUP BY t.ClinicianID, t.PayrollWorkWeekDatesID
