-- Every target funding value with its part count and first four parts.
SELECT PayeeID, PaymentID, TransactionCode, AccountFunding,
       CAST(len(string_split(AccountFunding, '.')) AS INTEGER) AS n_segments,
       split_part(AccountFunding, '.', 1) AS seg1, split_part(AccountFunding, '.', 2) AS seg2,
       split_part(AccountFunding, '.', 3) AS seg3, split_part(AccountFunding, '.', 4) AS seg4
FROM preprocessed
