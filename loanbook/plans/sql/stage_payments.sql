-- uses: incremental_payments
SELECT *, TIMESTAMPTZ '2025-10-01 00:00:00Z' AS loaded_at FROM incremental_payments
