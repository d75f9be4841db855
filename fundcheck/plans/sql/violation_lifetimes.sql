-- Per key and rule, the unbroken runs of target versions that the rule flags.
WITH versions AS (
  SELECT *, lead(loaded) OVER k AS next_at, row_number() OVER k AS version
  FROM (SELECT DISTINCT PayeeID, PaymentID, TransactionCode, loaded_at AS loaded FROM preprocessed
        WHERE PayeeID IS NOT NULL AND PaymentID IS NOT NULL AND TransactionCode IS NOT NULL)
  WINDOW k AS (PARTITION BY PayeeID, PaymentID, TransactionCode ORDER BY loaded)),
flags AS (
  SELECT DISTINCT pre.PayeeID, pre.PaymentID, pre.TransactionCode, pre.loaded_at AS loaded, s.rule_no
  FROM ({{_declared_source}}) s
  JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no
  JOIN preprocessed pre
    ON s.PayeeID = pre.PayeeID AND s.PaymentID = pre.PaymentID AND s.TransactionCode = pre.TransactionCode
  WHERE split_part(pre.AccountFunding, '.', 3) <> c.ttc),
runs AS (
  SELECT f.rule_no, v.*, v.version - row_number() OVER (
           PARTITION BY v.PayeeID, v.PaymentID, v.TransactionCode, f.rule_no ORDER BY v.version) AS run
  FROM flags f JOIN versions v
    ON v.PayeeID = f.PayeeID AND v.PaymentID = f.PaymentID AND v.TransactionCode = f.TransactionCode AND v.loaded = f.loaded)
SELECT PayeeID, PaymentID, TransactionCode, CAST(rule_no AS INTEGER) AS rule_no,
       CAST(min(loaded) AS TIMESTAMP) AS opened_at,
       CAST(CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS TIMESTAMP) AS closed_at,
       count(*) AS versions
FROM runs GROUP BY PayeeID, PaymentID, TransactionCode, rule_no, run
