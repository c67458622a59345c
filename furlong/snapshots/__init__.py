"""Full-history aggregates as of a given date.

Snapshots support predictions for upcoming races and historical analysis. They include every race,
so they must never be used as training features for those races: that would leak the outcome.
"""

from datetime import date

# Default as-of date for snapshots.
DEFAULT_AS_OF = date(2026, 2, 1)
