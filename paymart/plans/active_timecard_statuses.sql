SELECT ID, StatusName
FROM timecard_statuses
WHERE Active = TRUE
