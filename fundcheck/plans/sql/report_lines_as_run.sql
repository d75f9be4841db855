-- Fixed-width report of the as_run summary: header line, then one line per rule.
WITH s AS ({{summary_as_run}}),
pad AS (
  SELECT 1 AS line_no, 'Testcase_number' AS a, 'Total_Records_Count' AS b, 'Column' AS c, 'Pos' AS d,
         'Default_values' AS e, 'Passed_record_count' AS f, 'Failed_record_count' AS g,
         'Test_Status' AS h, 'Test_Case' AS i
  UNION ALL
  SELECT Testcase_number + 1, CAST(Testcase_number AS VARCHAR), CAST(Total_Records_Count AS VARCHAR),
         "Column", Pos, Default_values, CAST(Passed_record_count AS VARCHAR),
         CAST(Failed_record_count AS VARCHAR), Test_Status, Test_Case
  FROM s)
SELECT CAST(line_no AS INTEGER) AS line_no,
       a || repeat(' ', greatest(0, 20 - length(a))) || '|' ||
       b || repeat(' ', greatest(0, 20 - length(b))) || '|' ||
       c || repeat(' ', greatest(0, 40 - length(c))) || '|' ||
       d || repeat(' ', greatest(0, 10 - length(d))) || '|' ||
       e || repeat(' ', greatest(0, 30 - length(e))) || '|' ||
       f || repeat(' ', greatest(0, 20 - length(f))) || '|' ||
       g || repeat(' ', greatest(0, 20 - length(g))) || '|' ||
       h || repeat(' ', greatest(0, 10 - length(h))) || '|' || i AS line
FROM pad
