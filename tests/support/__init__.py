"""Shared test helpers. All names, IDs and amounts are synthetic."""
