-- Check 2 as run: character 7 Z regular payments whose code equals R01.
SELECT PaymentID, TransactionCategory, TransactionType, TransactionCode, target_funding, source_funding
FROM ({{violations_as_run}}) v
WHERE rule_no = 2
