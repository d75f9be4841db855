-- Convenience payments whose target funding code is not R04.
SELECT PaymentID, TransactionCategory, TransactionType, TransactionCode, target_funding, source_funding
FROM ({{violations_as_run}}) v
WHERE rule_no = 3
