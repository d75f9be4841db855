-- Rows whose trimmed transaction code is NULL or not 17 or 18 characters long.
SELECT 'source' AS side, PayeeID, PaymentID, TransactionCode, source_file,
       CAST(length(trim(TransactionCode, ' ')) AS INTEGER) AS code_length
FROM payment
WHERE TransactionCode IS NULL OR length(trim(TransactionCode, ' ')) NOT IN (17, 18)
UNION ALL
SELECT 'target', PayeeID, PaymentID, TransactionCode, source_file,
       CAST(length(trim(TransactionCode, ' ')) AS INTEGER)
FROM preprocessed
WHERE TransactionCode IS NULL OR length(trim(TransactionCode, ' ')) NOT IN (17, 18)
