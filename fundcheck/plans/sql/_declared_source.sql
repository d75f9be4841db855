-- Source rows with the declared rule whose scope they meet (scopes are disjoint).
SELECT s.*,
       CASE
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'Z' AND substring(code, 10, 1) = 'X'
              AND right(code, 1) NOT IN ('F', 'G', 'H') THEN 1
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 10, 1) = 'X'
              AND right(code, 1) IN ('F', 'G', 'H') THEN 2
         WHEN ty = 'D' AND cat = 'RECUR' AND substring(code, 10, 1) = 'N'
              AND substring(code, 18, 1) <> 'H' THEN 3
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'R' AND substring(code, 10, 1) = 'X'
              AND right(code, 1) NOT IN ('F', 'G', 'H') THEN 4
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'S' AND substring(code, 10, 1) = 'X'
              AND right(code, 1) NOT IN ('F', 'G', 'H') THEN 5
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'Z' AND substring(code, 10, 1) = 'N'
              AND right(code, 1) NOT IN ('F', 'G', 'H') THEN 6
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 10, 1) = 'N'
              AND right(code, 1) IN ('F', 'G', 'H') THEN 7
         WHEN ty = 'D' AND cat = 'RECUR' AND substring(code, 10, 1) IN ('X', '0')
              AND substring(code, 18, 1) <> 'H' THEN 8
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) = 'R' AND substring(code, 10, 1) = 'N'
              AND right(code, 1) NOT IN ('F', 'G', 'H') THEN 9
         WHEN ty = 'A' AND cat = 'RECUR' AND substring(code, 7, 1) IN ('W', 'S') AND substring(code, 10, 1) = 'N'
              AND right(code, 1) NOT IN ('F', 'G', 'H') THEN 10
         WHEN ty IN ('D', 'N') AND cat = 'RECUR' AND substring(code, 18, 1) = 'H' THEN 11
       END AS rule_no
FROM (SELECT *, trim(TransactionType, ' ') AS ty, trim(TransactionCategory, ' ') AS cat,
             trim(TransactionCode, ' ') AS code
      FROM payment) s
