-- Per key, the distinct rows of its latest load.
SELECT DISTINCT t.PayeeID, t.PaymentID, t.TransactionCode, t.TransactionType, t.TransactionCategory,
       t.AccountFunding, t.PaymentAmount, t.PaymentDate, t.source_file, CAST(t.loaded_at AS TIMESTAMP) AS loaded_at
FROM preprocessed t
JOIN (SELECT PayeeID, PaymentID, TransactionCode, max(loaded_at) AS latest FROM preprocessed
      GROUP BY PayeeID, PaymentID, TransactionCode) m
  ON m.PayeeID = t.PayeeID AND m.PaymentID = t.PaymentID AND m.TransactionCode = t.TransactionCode
 AND t.loaded_at = m.latest
