-- Pairs whose trimmed type or category differs between the sides.
SELECT p.PayeeID, p.PaymentID, p.TransactionCode,
       p.TransactionType AS source_type, t.TransactionType AS target_type,
       p.TransactionCategory AS source_category, t.TransactionCategory AS target_category
FROM payment p
JOIN preprocessed t
  ON p.PayeeID = t.PayeeID AND p.PaymentID = t.PaymentID AND p.TransactionCode = t.TransactionCode
WHERE trim(p.TransactionType, ' ') IS DISTINCT FROM trim(t.TransactionType, ' ')
   OR trim(p.TransactionCategory, ' ') IS DISTINCT FROM trim(t.TransactionCategory, ' ')
