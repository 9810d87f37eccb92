SELECT * FROM raw_billing WHERE year = 2024 AND month = 6 AND day = 7
