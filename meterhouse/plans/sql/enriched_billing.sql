-- with: staged_billing
SELECT * EXCLUDE (year, month, day) FROM staged_billing
