"""Counts, means and strike rates shared by grouped and point-in-time aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, stddev_samp

from furlong.functions.arithmetic import ratio


class Aggregates:
    """Aggregate expressions over the rows of a ``groupBy`` group. Nulls are ignored.

    Subclasses can override :meth:`sum`, :meth:`stddev` and :meth:`count` to aggregate over other
    rows, such as prior races only. All other aggregates are derived from these methods.
    """

    def sum(self, value: Column) -> Column:
        """Return the sum of the values, or null if there are none."""
        return F.sum(value)

    def stddev(self, value: Column) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return stddev_samp(value)

    def count(self, condition: Column | None = None) -> Column:
        """Count all rows, or only those matching ``condition`` if given."""
        return F.count("*") if condition is None else count_if(condition)

    def mean(
        self, value: Column, decimals: int | None = None, default: float | None = None
    ) -> Column:
        """Return the mean of the non-null values."""
        return ratio(self.sum(value), self.count(value.isNotNull()), decimals, default)

    def share(self, condition: Column) -> Column:
        """Return the unrounded fraction of rows matching ``condition``, or 0 if there are none."""
        return ratio(self.count(condition), self.count(), default=0)

    def rate(
        self, condition: Column, among: Column | None = None, default: float | None = 0
    ) -> Column:
        """Return the fraction of rows matching ``condition``, rounded to 4 decimals.

        If ``among`` is given, only rows matching it are considered.
        """
        match_count = self.count(condition if among is None else among & condition)
        return ratio(match_count, self.count(among), 4, default)


GROUP = Aggregates()
