-- Unmatched source rows matching a target row once key padding is ignored.
WITH lonely AS (
  SELECT * FROM payment p
  WHERE PayeeID IS NOT NULL AND PaymentID IS NOT NULL AND TransactionCode IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM preprocessed t WHERE t.PayeeID = p.PayeeID AND t.PaymentID = p.PaymentID
                    AND t.TransactionCode = p.TransactionCode))
SELECT s.PayeeID AS src_payee, s.PaymentID AS src_payment, s.TransactionCode AS src_code,
       t.PayeeID AS tgt_payee, t.PaymentID AS tgt_payment, t.TransactionCode AS tgt_code
FROM lonely s
JOIN preprocessed t
  ON trim(s.PayeeID, ' ') = trim(t.PayeeID, ' ')
 AND coalesce(nullif(ltrim(trim(s.PaymentID, ' '), '0'), ''), CASE WHEN trim(s.PaymentID, ' ') = '' THEN '' ELSE '0' END)
   = coalesce(nullif(ltrim(trim(t.PaymentID, ' '), '0'), ''), CASE WHEN trim(t.PaymentID, ' ') = '' THEN '' ELSE '0' END)
 AND trim(s.TransactionCode, ' ') = trim(t.TransactionCode, ' ')
WHERE t.PayeeID IS NOT NULL AND t.PaymentID IS NOT NULL AND t.TransactionCode IS NOT NULL
