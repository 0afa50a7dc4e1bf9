SELECT DATE '2025-09-30' AS as_of
