-- Per source signature: pairs, most frequent target segment 3 and its share.
WITH p AS (
  SELECT trim(s.TransactionType, ' ') AS ttype, trim(s.TransactionCategory, ' ') AS category,
         substring(trim(s.TransactionCode, ' '), 7, 1) AS char7,
         substring(trim(s.TransactionCode, ' '), 10, 1) AS char10,
         substring(trim(s.TransactionCode, ' '), 18, 1) AS char18,
         right(trim(s.TransactionCode, ' '), 1) IN ('F', 'G', 'H') AS fgh,
         split_part(t.AccountFunding, '.', 3) AS code
  FROM payment s
  JOIN preprocessed t
    ON s.PayeeID = t.PayeeID AND s.PaymentID = t.PaymentID AND s.TransactionCode = t.TransactionCode
  WHERE t.AccountFunding IS NOT NULL),
c AS (
  SELECT ttype, category, char7, char10, char18, fgh, code, count(*) AS n,
         row_number() OVER (PARTITION BY ttype, category, char7, char10, char18, fgh
                            ORDER BY count(*) DESC, code) AS rn,
         sum(count(*)) OVER (PARTITION BY ttype, category, char7, char10, char18, fgh) AS total
  FROM p GROUP BY ttype, category, char7, char10, char18, fgh, code)
SELECT ttype, category, char7, char10, char18, fgh, CAST(total AS BIGINT) AS n_pairs,
       code AS top_code, CAST(n AS BIGINT) AS top_pairs, CAST(n AS DOUBLE) / total AS share
FROM c WHERE rn = 1
