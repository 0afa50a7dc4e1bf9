"""Scoring, segmentation and forecasting models for the loan book, built with Spark ML and aggregations."""
