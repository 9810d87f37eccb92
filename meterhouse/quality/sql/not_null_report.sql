-- with: rule_counts
SELECT model, column_name, failures, failures = 0 AS passed FROM rule_counts
