-- The 20 payees with the most declared-rule violations.
SELECT CAST(rnk AS INTEGER) AS rank, PayeeID, failed, payments
FROM (SELECT PayeeID, CAST(count(*) AS BIGINT) AS failed, CAST(count(DISTINCT PaymentID) AS BIGINT) AS payments,
             row_number() OVER (ORDER BY count(*) DESC, PayeeID) AS rnk
      FROM ({{violations_declared}}) v
      GROUP BY PayeeID) t
WHERE rnk <= 20
