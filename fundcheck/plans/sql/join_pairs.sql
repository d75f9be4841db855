-- Every source/target pair on the raw key.
SELECT p.PayeeID, p.PaymentID, p.TransactionCode,
       p.TransactionType AS source_type, p.TransactionCategory AS source_category,
       p.AccountFunding AS source_funding,
       pre.TransactionType AS target_type, pre.TransactionCategory AS target_category,
       pre.AccountFunding AS target_funding
FROM payment p
JOIN preprocessed pre
  ON p.PayeeID = pre.PayeeID AND p.PaymentID = pre.PaymentID AND p.TransactionCode = pre.TransactionCode
