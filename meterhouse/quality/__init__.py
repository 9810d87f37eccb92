"""Data quality: rules beyond not-null, profiles of the raw table, and audits of loads and marts."""
