-- Source rows with no target row on the raw key.
SELECT PayeeID, PaymentID, TransactionCode, TransactionType, TransactionCategory, AccountFunding,
       PaymentAmount, PaymentDate, source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM payment p
WHERE NOT EXISTS (SELECT 1 FROM preprocessed t WHERE t.PayeeID = p.PayeeID AND t.PaymentID = p.PaymentID
                  AND t.TransactionCode = p.TransactionCode)
