-- Each load day's measures with mean and deviation of the 28 load days before.
WITH sources AS (SELECT DISTINCT PayeeID, PaymentID, TransactionCode, rule_no FROM ({{_declared_source}}) s),
failing AS (
  SELECT DISTINCT s.PayeeID, s.PaymentID, s.TransactionCode, t.AccountFunding
  FROM sources s JOIN ({{_declared_codes}}) c USING (rule_no)
  JOIN preprocessed t USING (PayeeID, PaymentID, TransactionCode)
  WHERE split_part(t.AccountFunding, '.', 3) <> c.ttc),
days AS (
  SELECT CAST(t.loaded_at AS DATE) AS load_date, count(*)::DOUBLE AS n_rows,
         avg(CASE WHEN t.AccountFunding IS NULL THEN 1 ELSE 0 END) AS null_funding,
         avg(CASE WHEN EXISTS (SELECT 1 FROM sources s WHERE s.PayeeID = t.PayeeID AND s.PaymentID = t.PaymentID
                               AND s.TransactionCode = t.TransactionCode) THEN 0 ELSE 1 END) AS no_source,
         avg(CASE WHEN EXISTS (SELECT 1 FROM failing f WHERE f.PayeeID = t.PayeeID AND f.PaymentID = t.PaymentID
                               AND f.TransactionCode = t.TransactionCode AND f.AccountFunding = t.AccountFunding)
                  THEN 1 ELSE 0 END) AS flagged
  FROM preprocessed t GROUP BY 1),
measures AS (
  SELECT load_date, 'rows' AS measure, n_rows AS value FROM days
  UNION ALL SELECT load_date, 'null_funding', null_funding FROM days
  UNION ALL SELECT load_date, 'no_source', no_source FROM days
  UNION ALL SELECT load_date, 'flagged', flagged FROM days),
judged AS (
  SELECT *, count(*) OVER w AS history_days, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS deviation
  FROM measures
  WINDOW w AS (PARTITION BY measure ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT load_date, measure, value, history_days, mean, deviation,
       coalesce(history_days >= 7 AND abs(value - mean) >= 1e-9
                AND abs(value - mean) > 3 * CASE WHEN deviation < 1e-9 THEN 0 ELSE deviation END, false) AS anomalous
FROM judged
