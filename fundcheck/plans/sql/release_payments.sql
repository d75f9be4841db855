-- Current target rows and rows without a complete key, with the reasons to hold them.
WITH flagged AS ({{stream_current_target}}),
rows AS (
  SELECT * EXCLUDE (flagged, rules), false AS keyless, flagged > 0 AS wrong,
         count(*) OVER (PARTITION BY PayeeID, PaymentID, TransactionCode) > 1 AS several
  FROM flagged
  UNION ALL
  SELECT DISTINCT PayeeID, PaymentID, TransactionCode, TransactionType, TransactionCategory, AccountFunding,
         PaymentAmount, PaymentDate, source_file, loaded_at, true, false, false
  FROM preprocessed WHERE PayeeID IS NULL OR PaymentID IS NULL OR TransactionCode IS NULL),
judged AS (
  SELECT * EXCLUDE (keyless, wrong, several), list_filter([
           CASE WHEN keyless THEN 'no_key' END,
           CASE WHEN NOT keyless AND NOT EXISTS (
             SELECT 1 FROM payment s WHERE s.PayeeID = r.PayeeID AND s.PaymentID = r.PaymentID
               AND s.TransactionCode = r.TransactionCode) THEN 'no_source' END,
           CASE WHEN several THEN 'several_versions' END,
           CASE WHEN AccountFunding IS NULL THEN 'no_funding' END,
           CASE WHEN wrong THEN 'wrong_code' END], lambda x: x IS NOT NULL) AS reasons
  FROM rows r)
SELECT * EXCLUDE (reasons), len(reasons) = 0 AS released, reasons FROM judged
