-- Pairs flagged by two or more as-run checks, with the flagging check numbers.
WITH s AS (SELECT row_number() OVER () AS sid, * FROM payment),
t AS (SELECT row_number() OVER () AS tid, * FROM preprocessed),
hits AS (
  SELECT v.sid, t.tid, v.rule_no
  FROM (SELECT a.*, s.sid FROM ({{_as_run_source}}) a
        JOIN s ON a.PayeeID = s.PayeeID AND a.PaymentID = s.PaymentID AND a.TransactionCode = s.TransactionCode
             AND a.TransactionType IS NOT DISTINCT FROM s.TransactionType
             AND a.TransactionCategory IS NOT DISTINCT FROM s.TransactionCategory
             AND a.AccountFunding IS NOT DISTINCT FROM s.AccountFunding
             AND a.PaymentAmount IS NOT DISTINCT FROM s.PaymentAmount
             AND a.PaymentDate IS NOT DISTINCT FROM s.PaymentDate
             AND a.source_file = s.source_file AND a.loaded_at = s.loaded_at) v
  JOIN t ON v.PayeeID = t.PayeeID AND v.PaymentID = t.PaymentID AND v.TransactionCode = t.TransactionCode
  WHERE CASE WHEN v.flag_equal THEN split_part(t.AccountFunding, '.', 3) = v.ttc
             ELSE split_part(t.AccountFunding, '.', 3) <> v.ttc END),
grouped AS (
  SELECT sid, tid, list_sort(list_distinct(list(CAST(rule_no AS INTEGER)))) AS rule_nos
  FROM hits GROUP BY sid, tid HAVING count(DISTINCT rule_no) >= 2)
SELECT s.PayeeID, t.PaymentID, t.TransactionCategory, t.TransactionType, t.TransactionCode,
       t.AccountFunding AS target_funding, s.AccountFunding AS source_funding, g.rule_nos
FROM grouped g JOIN s ON s.sid = g.sid JOIN t ON t.tid = g.tid
