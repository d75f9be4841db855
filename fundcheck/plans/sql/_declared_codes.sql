-- Declared rules: number, name and expected segment-3 code.
SELECT * FROM (VALUES
  (1, 'Regular_Payment', 'R01'), (2, 'Tax_Free', 'R03'), (3, 'Convenience', 'R04'),
  (4, 'Reimbursement', 'R05'), (5, 'Special', 'R06'), (6, 'Novated_Regular_Payment', 'E01'),
  (7, 'Novated_Tax_Free', 'E03'), (8, 'Novated_Convenience', 'E04'), (9, 'Novated_Reimbursement', 'E05'),
  (10, 'Novated_Special', 'E06'), (11, 'H_Deduction', 'MH1')) AS c(rule_no, rule_name, ttc)
