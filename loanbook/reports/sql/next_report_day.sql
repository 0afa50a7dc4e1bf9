SELECT DATE '2025-10-31' AS as_of
