-- Declared error records computed over the parsed delivered files.
WITH payment AS (SELECT * FROM ({{_parsed_records}}) r WHERE feed = 'source'),
     preprocessed AS (SELECT * FROM ({{_parsed_records}}) r WHERE feed = 'target')
SELECT * FROM ({{error_records_declared}}) x
