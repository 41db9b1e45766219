WITH v AS (
    SELECT DISTINCT ON (TimecardID, SourceModifiedDate) * FROM timecards
)
SELECT TimecardID,
       SourceModifiedDate AS valid_from,
       lead(SourceModifiedDate) OVER w AS valid_to,
       lead(SourceModifiedDate) OVER w IS NULL AS is_current,
       StatusID,
       lag(StatusID) OVER w AS previous_status_id,
       FacilityID,
       PayBillRecordTypeID,
       IsReportable
FROM v
WINDOW w AS (PARTITION BY TimecardID ORDER BY SourceModifiedDate)
