-- Per transaction kind: registry entries, loaded fact rows, facts without an entry and
-- entries without a fact.
WITH f AS (
    SELECT 0 AS k, CAST(PayrollDetailsID AS BIGINT) AS s FROM PayrollDetails
    UNION ALL SELECT 1, CAST(OtherPaymentID AS BIGINT) FROM OtherPayments_Pay
    UNION ALL SELECT 2, CAST(OtherPaymentID AS BIGINT) FROM OtherPayments_Bill
), r AS (
    SELECT CAST(PayBillTypeID AS INTEGER) AS k, PayrollSourceID AS s FROM registry
), j AS (
    SELECT coalesce(f.k, r.k) AS k, f.s IS NOT NULL AS has_f, r.s IS NOT NULL AS has_r
    FROM f FULL OUTER JOIN r ON f.k = r.k AND f.s = r.s
), kinds AS (
    SELECT * FROM (VALUES (0), (1), (2)) AS t(k)
)
SELECT CAST(kinds.k AS SMALLINT) AS PayBillTypeID,
       CAST(coalesce(sum(CASE WHEN has_r THEN 1 ELSE 0 END), 0) AS BIGINT) AS entries,
       CAST(coalesce(sum(CASE WHEN has_f THEN 1 ELSE 0 END), 0) AS BIGINT) AS facts,
       CAST(coalesce(sum(CASE WHEN has_f AND NOT has_r THEN 1 ELSE 0 END), 0) AS BIGINT) AS unregistered,
       CAST(coalesce(sum(CASE WHEN has_r AND NOT has_f THEN 1 ELSE 0 END), 0) AS BIGINT) AS orphaned
FROM kinds LEFT JOIN j ON j.k = kinds.k
GROUP BY kinds.k
