-- Per rule number: flagged pairs as run, as declared, and under one reading only.
WITH p AS (
  SELECT trim(s.TransactionType, ' ') AS ty, trim(s.TransactionCategory, ' ') AS cat,
         trim(s.TransactionCode, ' ') AS code, split_part(t.AccountFunding, '.', 3) AS seg
  FROM payment s
  JOIN preprocessed t
    ON s.PayeeID = t.PayeeID AND s.PaymentID = t.PaymentID AND s.TransactionCode = t.TransactionCode),
f AS (
  SELECT 1 AS rule_no,
         coalesce(ty = 'A' AND cat = 'RECUR' AND substring(code, 10, 1) = 'X'
                  AND right(code, 1) NOT IN ('F', 'G', 'H') AND seg = 'R01', FALSE) AS a,
         coalesce(ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'Z' AND substring(code, 10, 1) = 'X'
                  AND right(code, 1) NOT IN ('F', 'G', 'H') AND seg <> 'R01', FALSE) AS d
  FROM p
  UNION ALL
  SELECT 2,
         coalesce(ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'Z' AND substring(code, 10, 1) = 'X'
                  AND right(code, 1) NOT IN ('F', 'G', 'H') AND seg = 'R01', FALSE),
         coalesce(ty = 'A' AND cat = 'RECUR' AND substring(code, 10, 1) = 'X'
                  AND right(code, 1) IN ('F', 'G', 'H') AND seg <> 'R03', FALSE)
  FROM p),
twelve AS (
  SELECT rule_no, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS fa, CAST(count(*) FILTER (WHERE d) AS BIGINT) AS fd,
         CAST(count(*) FILTER (WHERE a AND NOT d) AS BIGINT) AS oa,
         CAST(count(*) FILTER (WHERE d AND NOT a) AS BIGINT) AS od
  FROM f GROUP BY rule_no),
rest AS (
  SELECT rule_no, failed AS fa, failed AS fd, CAST(0 AS BIGINT) AS oa, CAST(0 AS BIGINT) AS od
  FROM ({{count_failures_declared}}) c WHERE rule_no >= 3)
SELECT CAST(r.rule_no AS INTEGER) AS rule_no, coalesce(x.fa, 0) AS failed_as_run, coalesce(x.fd, 0) AS failed_declared,
       coalesce(x.oa, 0) AS only_as_run, coalesce(x.od, 0) AS only_declared
FROM (SELECT rule_no FROM ({{_declared_codes}}) c WHERE rule_no <= 2) r
LEFT JOIN twelve x ON x.rule_no = r.rule_no
UNION ALL
SELECT CAST(rule_no AS INTEGER), fa, fd, oa, od FROM rest
