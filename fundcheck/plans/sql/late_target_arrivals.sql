-- Target rows loaded two days or more after their payment date's midnight.
SELECT PayeeID, PaymentID, TransactionCode, TransactionType, TransactionCategory, AccountFunding,
       PaymentAmount, PaymentDate, source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
       CAST(floor((epoch(loaded_at) - epoch(CAST(d AS TIMESTAMP))) / 3600) AS BIGINT) AS lag_hours
FROM (SELECT *,
             CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(PaymentDate, '%Y-%m-%d') AS DATE)
                  WHEN regexp_full_match(PaymentDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN CAST(try_strptime(PaymentDate, '%d/%m/%Y') AS DATE) END AS d
      FROM preprocessed) t
WHERE d IS NOT NULL AND epoch(loaded_at) - epoch(CAST(d AS TIMESTAMP)) >= 172800
