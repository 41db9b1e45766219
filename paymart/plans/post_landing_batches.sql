WITH line AS (
  SELECT 'timecards' AS source_table, TimecardID AS id, SourceModifiedDate AS v, BronzeCreatedDate FROM timecards
  UNION ALL SELECT 'payroll_details', PayrollDetailsID, SourceModifiedDate, BronzeCreatedDate FROM payroll_details
  UNION ALL SELECT 'other_payments', OtherPaymentID, SourceModifiedDate, BronzeCreatedDate FROM other_payments
), day AS (
  SELECT source_table, BronzeCreatedDate, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 1) AS repeated_ids
  FROM (SELECT source_table, BronzeCreatedDate, id, count(*) AS n FROM line GROUP BY ALL) GROUP BY ALL
), posted AS (
  SELECT line.*, max(v) OVER (PARTITION BY source_table, id ORDER BY BronzeCreatedDate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM line JOIN day USING (source_table, BronzeCreatedDate) WHERE repeated_ids = 0
), effect AS (
  SELECT source_table, BronzeCreatedDate, count(*) FILTER (stored IS NULL) AS inserted, count(*) FILTER (v > stored) AS replaced, count(*) FILTER (v <= stored) AS skipped
  FROM posted GROUP BY ALL
)
SELECT source_table, BronzeCreatedDate, row_count, repeated_ids, repeated_ids > 0 AS refused,
  coalesce(inserted, 0) AS inserted, coalesce(replaced, 0) AS replaced, coalesce(skipped, 0) AS skipped
FROM day LEFT JOIN effect USING (source_table, BronzeCreatedDate)
