"""Furlong turns scraped horse-racing results into leakage-free training data on Spark."""
