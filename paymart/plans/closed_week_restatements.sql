WITH line AS (
  SELECT 'payroll_details' AS source_table, PayrollDetailsID AS id, SourceModifiedDate AS v, BronzeCreatedDate AS landed, Amount, ProcessedDate::DATE AS day, IsDeleted FROM payroll_details
  UNION ALL SELECT 'other_payments', OtherPaymentID, SourceModifiedDate, BronzeCreatedDate, Amount, ProcessedDate::DATE, IsDeleted FROM other_payments
), week AS (
  SELECT Id AS week, FromDateTime::DATE AS f, ToDateTime::DATE AS t FROM payroll_work_week_dates
), candidate AS (
  SELECT DISTINCT source_table, id, week, f, t FROM line JOIN week ON day BETWEEN f AND t
), at_close AS (
  SELECT c.*, Amount, day, IsDeleted FROM candidate c JOIN line l USING (source_table, id) WHERE landed <= t + 1
  QUALIFY row_number() OVER (PARTITION BY source_table, id, week ORDER BY v DESC) = 1
), today AS (
  SELECT c.*, Amount, day, IsDeleted FROM candidate c JOIN line l USING (source_table, id)
  QUALIFY row_number() OVER (PARTITION BY source_table, id, week ORDER BY v DESC) = 1
), pair AS (
  SELECT c.source_table, c.week, c.t, a.Amount AS a, n.Amount AS n,
    coalesce(a.day BETWEEN c.f AND c.t AND a.IsDeleted IS NOT TRUE, FALSE) AS was, coalesce(n.day BETWEEN c.f AND c.t AND n.IsDeleted IS NOT TRUE, FALSE) AS is_now
  FROM candidate c LEFT JOIN at_close a USING (source_table, id, week) LEFT JOIN today n USING (source_table, id, week)
)
SELECT source_table, week AS PayrollWorkWeeksDatesID, (t + 1)::DATE AS processing_date,
  count(*) FILTER (was) AS lines_at_close, coalesce(sum(a) FILTER (was), 0)::DECIMAL(29,4) AS amount_at_close,
  count(*) FILTER (is_now) AS lines_now, coalesce(sum(n) FILTER (is_now), 0)::DECIMAL(29,4) AS amount_now,
  count(*) FILTER (is_now AND NOT was) AS late_lines, count(*) FILTER (was AND NOT is_now) AS dropped_lines,
  count(*) FILTER (was AND is_now AND a IS DISTINCT FROM n) AS changed_lines
FROM pair WHERE was OR is_now GROUP BY ALL
