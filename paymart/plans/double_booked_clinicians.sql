WITH card AS (
  SELECT * FROM timecards QUALIFY row_number() OVER (PARTITION BY TimecardID ORDER BY SourceModifiedDate DESC) = 1
), line AS (
  SELECT * FROM payroll_details
  QUALIFY row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) = 1
), shift AS (
  SELECT PayrollDetailsID AS id, ClinicianID, FacilityID, ShiftStartDateTime AS s, ShiftEndDateTime AS e
  FROM line JOIN card ON line.TimeCardID = card.TimecardID
  WHERE IsDeleted IS NOT TRUE AND ShiftEndDateTime > ShiftStartDateTime AND ClinicianID IS NOT NULL AND FacilityID IS NOT NULL
)
SELECT a.id AS first_line, b.id AS second_line, a.ClinicianID, a.FacilityID AS first_facility, b.FacilityID AS second_facility,
  greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM shift a JOIN shift b ON a.ClinicianID = b.ClinicianID AND a.FacilityID <> b.FacilityID AND a.id < b.id AND a.s < b.e AND b.s < a.e
