-- Regular payments whose target funding code equals R01 (check 1 as run).
SELECT PaymentID, TransactionCategory, TransactionType, TransactionCode, target_funding, source_funding
FROM ({{violations_as_run}}) v
WHERE rule_no = 1
