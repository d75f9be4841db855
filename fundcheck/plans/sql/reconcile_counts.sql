-- One-row reconciliation of the two extracts.
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM payment) AS source_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM preprocessed) AS target_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM payment p JOIN preprocessed t
     ON p.PayeeID = t.PayeeID AND p.PaymentID = t.PaymentID AND p.TransactionCode = t.TransactionCode) AS pairs,
  (SELECT CAST(count(*) AS BIGINT) FROM ({{unmatched_source_rows}}) u) AS source_unmatched,
  (SELECT CAST(count(*) AS BIGINT) FROM ({{unmatched_target_rows}}) u) AS target_unmatched,
  (SELECT CAST(count(*) AS BIGINT) FROM preprocessed WHERE AccountFunding IS NULL) AS target_null_funding,
  (SELECT CAST(count(*) AS BIGINT) FROM ({{_declared_source}}) s WHERE rule_no IS NULL) AS source_uncovered
