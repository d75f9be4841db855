-- The current target, each row with how often and by which rules it is flagged.
SELECT pre.PayeeID, pre.PaymentID, pre.TransactionCode, pre.TransactionType, pre.TransactionCategory,
       pre.AccountFunding, pre.PaymentAmount, pre.PaymentDate, pre.source_file, pre.loaded_at,
       count(c.rule_no) AS flagged,
       list_sort(coalesce(list(DISTINCT CAST(c.rule_no AS INTEGER)) FILTER (c.rule_no IS NOT NULL), [])) AS rules
FROM ({{upsert_current_target}}) pre
LEFT JOIN ({{_declared_source}}) s
  ON s.PayeeID = pre.PayeeID AND s.PaymentID = pre.PaymentID AND s.TransactionCode = pre.TransactionCode
LEFT JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no AND split_part(pre.AccountFunding, '.', 3) <> c.ttc
GROUP BY ALL
