-- Rows of the target extract.
SELECT CAST(count(*) AS BIGINT) AS total_records FROM preprocessed
