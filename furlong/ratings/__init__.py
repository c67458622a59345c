"""Compute horse ratings from results and look up externally supplied ratings."""
