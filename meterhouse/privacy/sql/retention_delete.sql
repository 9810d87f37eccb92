SELECT * FROM raw_billing WHERE partition_date >= DATE '2024-04-01'
