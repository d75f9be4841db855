-- Reports over everything loaded up to each day, each compared with the one before.
WITH days AS (
  SELECT CAST(loaded_at AS DATE) AS d FROM payment UNION SELECT CAST(loaded_at AS DATE) FROM preprocessed),
pairs AS (
  SELECT s.rule_no, greatest(CAST(s.loaded_at AS DATE), CAST(pre.loaded_at AS DATE)) AS d, count(*) AS n
  FROM ({{_declared_source}}) s
  JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no
  JOIN preprocessed pre
    ON s.PayeeID = pre.PayeeID AND s.PaymentID = pre.PaymentID AND s.TransactionCode = pre.TransactionCode
  WHERE split_part(pre.AccountFunding, '.', 3) <> c.ttc
  GROUP BY ALL),
reports AS (
  SELECT d, c.rule_no, c.rule_name,
         (SELECT count(*) FROM preprocessed t WHERE CAST(t.loaded_at AS DATE) <= days.d) AS total,
         CAST(coalesce((SELECT sum(n) FROM pairs p WHERE p.rule_no = c.rule_no AND p.d <= days.d), 0) AS BIGINT) AS failed
  FROM days, ({{_declared_codes}}) c),
fields AS (
  SELECT *, total - failed AS passed, CASE WHEN failed > 0 THEN 'Fail' ELSE 'Pass' END AS status FROM reports),
both_runs AS (
  SELECT *, lag(d) OVER w AS pd, lag(total) OVER w AS ptotal, lag(passed) OVER w AS ppassed,
         lag(failed) OVER w AS pfailed, lag(status) OVER w AS pstatus
  FROM fields WINDOW w AS (PARTITION BY rule_no ORDER BY d))
SELECT d AS run_date, pd AS previous_run_date, CAST(rule_no AS INTEGER) AS Testcase_number, rule_name AS Test_Case,
       list_filter([CASE WHEN total <> ptotal THEN 'Total_Records_Count' END,
                    CASE WHEN passed <> ppassed THEN 'Passed_record_count' END,
                    CASE WHEN failed <> pfailed THEN 'Failed_record_count' END,
                    CASE WHEN status <> pstatus THEN 'Test_Status' END], lambda x: x IS NOT NULL) AS changed,
       status AS Test_Status, total AS Total_Records_Count, passed AS Passed_record_count,
       failed AS Failed_record_count, pstatus AS previous_Test_Status, ptotal AS previous_Total_Records_Count,
       ppassed AS previous_Passed_record_count, pfailed AS previous_Failed_record_count
FROM both_runs
WHERE pd IS NOT NULL AND (total <> ptotal OR passed <> ppassed OR failed <> pfailed OR status <> pstatus)
