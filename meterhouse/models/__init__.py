"""The models: ``raw_billing`` → ``stg_billing`` → ``int_billing_enriched`` → the two marts."""
