-- Once every target row has arrived: the declared summary's counts and status.
SELECT Testcase_number, Total_Records_Count, Failed_record_count, Passed_record_count, Test_Status
FROM ({{summary_declared}}) s
