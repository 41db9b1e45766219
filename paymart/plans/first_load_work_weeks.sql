SELECT CAST(Id AS INTEGER) AS PayrollWorkWeeksDatesID,
       Year AS WorkWeekYear,
       WorkWeekNumber,
       CAST(FromDateTime AS DATE) AS WorkWeekFromDate,
       CAST(ToDateTime AS DATE) AS WorkWeekToDate,
       CAST(FromDateTime AS DATE) AS PayrollWorkWeekFromDate,
       CAST(ToDateTime AS DATE) AS PayrollWorkWeekToDate,
       CAST(CAST(ToDateTime AS DATE) + INTERVAL 1 DAY AS DATE) AS PayrollProcessingDate,
       IsBiWeeklyRegular
FROM payroll_work_week_dates
