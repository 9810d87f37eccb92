SELECT * EXCLUDE (resource_id, user_id, invoice_id, partition_date) FROM raw_billing
