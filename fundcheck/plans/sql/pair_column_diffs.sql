-- Per pair with a difference: the differing payment columns, in order.
SELECT * FROM (
  SELECT p.PayeeID, p.PaymentID, p.TransactionCode,
         list_filter([
           CASE WHEN p.TransactionType IS DISTINCT FROM t.TransactionType THEN 'TransactionType' END,
           CASE WHEN p.TransactionCategory IS DISTINCT FROM t.TransactionCategory THEN 'TransactionCategory' END,
           CASE WHEN p.AccountFunding IS DISTINCT FROM t.AccountFunding THEN 'AccountFunding' END,
           CASE WHEN p.PaymentAmount IS DISTINCT FROM t.PaymentAmount THEN 'PaymentAmount' END,
           CASE WHEN p.PaymentDate IS DISTINCT FROM t.PaymentDate THEN 'PaymentDate' END
         ], lambda x: x IS NOT NULL) AS diff_columns
  FROM payment p
  JOIN preprocessed t
    ON p.PayeeID = t.PayeeID AND p.PaymentID = t.PaymentID AND p.TransactionCode = t.TransactionCode) d
WHERE len(diff_columns) > 0
