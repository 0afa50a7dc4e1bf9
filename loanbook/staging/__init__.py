"""Transformations that turn raw deliveries into one cleaned, flagged row per id.

These are pure DataFrame functions; :mod:`loanbook.plans` writes their results.
"""
