"""Data sources and sinks: deliveries, warehouse tables and scratch storage."""
