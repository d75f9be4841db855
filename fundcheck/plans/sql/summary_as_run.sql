-- Pass/fail summary of the as-run checks, status repeated as Test_Case.
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS total FROM preprocessed),
     f AS ({{count_failures_as_run}})
SELECT f.rule_no AS Testcase_number, t.total AS Total_Records_Count, 'AccountFunding' AS "Column",
       '85-100' AS Pos, 'NA' AS Default_values, t.total - f.failed AS Passed_record_count,
       f.failed AS Failed_record_count,
       CASE WHEN f.failed > 0 THEN 'Fail' ELSE 'Pass' END AS Test_Status,
       CASE WHEN f.failed > 0 THEN 'Fail' ELSE 'Pass' END AS Test_Case
FROM f, t
