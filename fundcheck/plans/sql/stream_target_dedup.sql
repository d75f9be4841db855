-- Each distinct target row once.
SELECT DISTINCT PayeeID, PaymentID, TransactionCode, TransactionType, TransactionCategory, AccountFunding,
       PaymentAmount, PaymentDate, source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM preprocessed
