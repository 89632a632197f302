"""Experiment tracking for model runs."""
