SELECT * FROM raw_billing ANTI JOIN erasure_requests USING (user_id)
