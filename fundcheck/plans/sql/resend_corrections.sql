-- Keys re-sent in a later load with a different funding value.
WITH k AS (
  SELECT PayeeID, PaymentID, TransactionCode, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
         CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_loads,
         count(DISTINCT AccountFunding) + max(CASE WHEN AccountFunding IS NULL THEN 1 ELSE 0 END) AS n_funding
  FROM preprocessed
  WHERE PayeeID IS NOT NULL AND PaymentID IS NOT NULL AND TransactionCode IS NOT NULL
  GROUP BY PayeeID, PaymentID, TransactionCode)
SELECT k.PayeeID, k.PaymentID, k.TransactionCode, CAST(k.first_loaded AS TIMESTAMP) AS first_loaded,
       CAST(k.last_loaded AS TIMESTAMP) AS last_loaded, k.n_loads,
       (SELECT max(t.AccountFunding) FROM preprocessed t
         WHERE t.PayeeID = k.PayeeID AND t.PaymentID = k.PaymentID AND t.TransactionCode = k.TransactionCode
           AND t.loaded_at = k.last_loaded) AS last_funding
FROM k
WHERE n_loads >= 2 AND n_funding >= 2
