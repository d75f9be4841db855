-- Every flagged pair of the as-run checks, tagged with the check number.
SELECT CAST(s.rule_no AS INTEGER) AS rule_no, s.PayeeID, pre.PaymentID, pre.TransactionCategory,
       pre.TransactionType, pre.TransactionCode,
       pre.AccountFunding AS target_funding, s.AccountFunding AS source_funding
FROM ({{_as_run_source}}) s
JOIN preprocessed pre
  ON s.PayeeID = pre.PayeeID AND s.PaymentID = pre.PaymentID AND s.TransactionCode = pre.TransactionCode
WHERE CASE WHEN s.flag_equal THEN split_part(pre.AccountFunding, '.', 3) = s.ttc
           ELSE split_part(pre.AccountFunding, '.', 3) <> s.ttc END
