SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TimecardID ORDER BY SourceModifiedDate DESC) AS rn
    FROM timecards
) WHERE rn = 1
