-- Source rows with each as-run check whose scope they meet (scopes overlap).
WITH s AS (
  SELECT *, trim(TransactionType, ' ') AS ty, trim(TransactionCategory, ' ') AS cat,
         trim(TransactionCode, ' ') AS code
  FROM payment)
SELECT *, 1 AS rule_no, 'R01' AS ttc, TRUE AS flag_equal FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 10, 1) = 'X' AND right(code, 1) NOT IN ('F', 'G', 'H')
UNION ALL
SELECT *, 2, 'R01', TRUE FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'Z' AND substring(code, 10, 1) = 'X'
   AND right(code, 1) NOT IN ('F', 'G', 'H')
UNION ALL
SELECT *, 3, 'R04', FALSE FROM s
 WHERE ty = 'D' AND cat = 'RECUR' AND substring(code, 10, 1) = 'N' AND substring(code, 18, 1) <> 'H'
UNION ALL
SELECT *, 4, 'R05', FALSE FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'R' AND substring(code, 10, 1) = 'X'
   AND right(code, 1) NOT IN ('F', 'G', 'H')
UNION ALL
SELECT *, 5, 'R06', FALSE FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'S' AND substring(code, 10, 1) = 'X'
   AND right(code, 1) NOT IN ('F', 'G', 'H')
UNION ALL
SELECT *, 6, 'E01', FALSE FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'Z' AND substring(code, 10, 1) = 'N'
   AND right(code, 1) NOT IN ('F', 'G', 'H')
UNION ALL
SELECT *, 7, 'E03', FALSE FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 10, 1) = 'N' AND right(code, 1) IN ('F', 'G', 'H')
UNION ALL
SELECT *, 8, 'E04', FALSE FROM s
 WHERE ty = 'D' AND cat = 'RECUR' AND substring(code, 10, 1) IN ('X', '0') AND substring(code, 18, 1) <> 'H'
UNION ALL
SELECT *, 9, 'E05', FALSE FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'R' AND substring(code, 10, 1) = 'N'
   AND right(code, 1) NOT IN ('F', 'G', 'H')
UNION ALL
SELECT *, 10, 'E06', FALSE FROM s
 WHERE ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) IN ('W', 'S') AND substring(code, 10, 1) = 'N'
   AND right(code, 1) NOT IN ('F', 'G', 'H')
UNION ALL
SELECT *, 11, 'MH1', FALSE FROM s
 WHERE ty IN ('D', 'N') AND cat = 'RECUR' AND substring(code, 18, 1) = 'H'
