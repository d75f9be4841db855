-- Error records for every as_run violation.
SELECT rule_no AS Testcase_number, PayeeID, PaymentID, TransactionCode, target_funding, source_funding,
       split_part(target_funding, '.', 3) AS Value_in_File, 'AccountFunding' AS Field
FROM ({{violations_as_run}}) v
