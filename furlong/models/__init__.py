"""Baseline models for measuring the features' predictive power and detecting target leakage."""
