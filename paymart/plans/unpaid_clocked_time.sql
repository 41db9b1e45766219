WITH line AS (
  SELECT * FROM payroll_details
  QUALIFY row_number() OVER (PARTITION BY PayrollDetailsID ORDER BY SourceModifiedDate DESC) = 1
), paid AS (
  SELECT TimeCardID, ShiftStartDateTime AS s, ShiftEndDateTime AS e FROM line
  WHERE IsDeleted IS NOT TRUE AND ExcludeFromPayBill IS NOT TRUE AND TestFlag IS NOT TRUE AND ShiftEndDateTime > ShiftStartDateTime
), worked AS (
  SELECT * FROM payroll_shifts WHERE IsVoid IS NOT TRUE AND TestFlag IS NOT TRUE AND TimeCardID IS NOT NULL AND ClockOut > ClockIn
), cover AS (
  SELECT ShiftLineID, greatest(s, ClockIn) AS s, least(e, ClockOut) AS e
  FROM worked JOIN paid ON paid.TimeCardID = worked.TimeCardID AND s < ClockOut AND e > ClockIn
), gap_start AS (
  -- a gap can only begin where the shift or a cover ends, and outside all covers
  SELECT ShiftLineID, ClockIn AS t FROM worked UNION SELECT ShiftLineID, e FROM cover
), gap AS (
  SELECT g.ShiftLineID, g.t AS unpaid_from,
    coalesce((SELECT min(c.s) FROM cover c WHERE c.ShiftLineID = g.ShiftLineID AND c.s >= g.t), w.ClockOut) AS unpaid_to, w.TimeCardID
  FROM gap_start g JOIN worked w ON w.ShiftLineID = g.ShiftLineID
  WHERE NOT EXISTS (SELECT 1 FROM cover c WHERE c.ShiftLineID = g.ShiftLineID AND c.s <= g.t AND c.e > g.t)
)
SELECT ShiftLineID, TimeCardID, unpaid_from, unpaid_to FROM gap WHERE unpaid_to >= unpaid_from + INTERVAL 15 MINUTE
