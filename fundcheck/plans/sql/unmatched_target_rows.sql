-- Target rows with no source row on the raw key.
SELECT PayeeID, PaymentID, TransactionCode, TransactionType, TransactionCategory, AccountFunding,
       PaymentAmount, PaymentDate, source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM preprocessed t
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE t.PayeeID = p.PayeeID AND t.PaymentID = p.PaymentID
                  AND t.TransactionCode = p.TransactionCode)
