-- Paired targets whose funding is too short to hold a code.
SELECT t.PayeeID, t.PaymentID, t.TransactionCode, t.AccountFunding AS target_funding, count(*) AS source_rows
FROM preprocessed t
JOIN payment s USING (PayeeID, PaymentID, TransactionCode)
WHERE t.AccountFunding NOT LIKE '%.%.%'
GROUP BY ALL
