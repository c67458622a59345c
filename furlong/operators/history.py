"""Point-in-time features, written as ordinary column expressions.

A *feature family* is a function that takes a :class:`History` and returns named columns::

    def strike_rate(history):
        prior_runs = history.of("jockey_slug", "track_name")
        return {"rides_here": prior_runs.count(), "win_rate_here": prior_runs.rate(won())}

    with_history(runs(tables), tables.skew, strike_rate)

Families passed in the same call share shuffles, sorts and windows. Their aggregates always
exclude the current row's race.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, least, lit, sqrt, when

from furlong.functions.aggregates import Aggregates
from furlong.functions.arithmetic import fill_null, ratio
from furlong.functions.racing import RUN_KEY
from furlong.functions.rules import Columns, alias_columns
from furlong.operators.lookback import Lookback, Total, WindowFunction, with_lookbacks
from furlong.operators.skew import Skew


class Past(Aggregates):
    """Aggregates over the rows of one group in races before the current row's race."""

    def __init__(self, keys: tuple[str, ...]) -> None:
        self.lookback = Lookback(keys)
        self._answers: dict[str, Column] = {}

    def count(self, condition: Column | None = None) -> Column:
        """Count the prior rows, optionally only those matching ``condition``."""

        def register(name: str) -> None:
            indicator = lit(1) if condition is None else when(condition, 1)
            self.lookback.totals[name] = Total(F.sum, indicator, is_count=True)

        return self._answer(f"count {condition}", register, default=0)

    def sum(self, value: Column) -> Column:
        """Return the sum of ``value`` over prior rows."""
        return self._total(F.sum, value)

    def min(self, value: Column) -> Column:
        """Return the minimum of ``value`` over prior rows."""
        return self._total(F.min, value)

    def max(self, value: Column) -> Column:
        """Return the maximum of ``value`` over prior rows."""
        return self._total(F.max, value)

    def stddev(self, value: Column) -> Column:
        """Return the sample standard deviation of ``value`` over prior rows.

        The result is null for fewer than two values and exactly 0 if all are equal. The
        sum-of-squares formula loses precision when values are large relative to their spread, so
        centre such values first.
        """
        value = value.cast("double")
        count = self.count(value.isNotNull()).cast("double")
        total = self.sum(value)
        numerator = count * self.sum(value * value) - total * total
        numerator = when(
            (self.min(value) < self.max(value)) & (numerator > 0), numerator
        ).otherwise(0)
        return when(count > 1, sqrt(ratio(numerator, count * (count - 1))))

    def previous(self, value: Column, runs_back: int = 1) -> Column:
        """Return ``value`` lagged by ``runs_back`` runs."""

        def lagged(window: WindowSpec) -> Column:
            return lag(value, runs_back).over(window)

        return self._recent(lagged, value, runs_back)

    def recent_mean(
        self, value: Column, depth: int, decimals: int, default: float
    ) -> Column:
        """Return the rolling mean of a non-null integer column over up to ``depth`` prior runs."""

        def recent_sum(window: WindowSpec) -> Column:
            running_sum = F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            return lag(running_sum).over(window) - lag(running_sum, depth + 1, 0).over(
                window
            )

        total = self._recent(recent_sum, value, depth)
        return ratio(total, least(self.count(), lit(depth)), decimals, default)

    def count_within(self, days: int) -> Column:
        """Count the rows dated 1 to ``days`` days before the race date."""
        day_spans = self.lookback.day_spans
        return self._answer(
            f"{days} days", lambda name: day_spans.update({name: days}), default=0
        )

    def _total(self, agg_func: Callable[[Column], Column], value: Column) -> Column:
        def register(name: str) -> None:
            self.lookback.totals[name] = Total(agg_func, value)

        return self._answer(f"{agg_func.__name__} {value}", register)

    def _recent(self, window_func: WindowFunction, value: Column, depth: int) -> Column:
        def register(name: str) -> None:
            self.lookback.recents[name] = window_func
            self.lookback.depth = max(self.lookback.depth, depth)

        return self._answer(f"{window_func.__name__} {depth} {value}", register)

    def _answer(
        self,
        cache_key: str,
        register: Callable[[str], None],
        default: int | None = None,
    ) -> Column:
        """Return an aggregate's result column, registering it only once per ``cache_key``."""
        if cache_key not in self._answers:
            name = self.lookback.work_column(str(len(self._answers)))
            register(name)
            self._answers[cache_key] = (
                col(name) if default is None else fill_null(name, default)
            )
        return self._answers[cache_key]


class History:
    """Registry of :class:`Past` instances, one per tuple of grouping keys."""

    def __init__(self) -> None:
        self.pasts: dict[tuple[str, ...], Past] = {}

    def of(self, entity_key: str, *extra_keys: str) -> Past:
        """Return the history of rows matching this row on ``entity_key`` and ``extra_keys``."""
        keys = (entity_key, *extra_keys)
        return self.pasts.setdefault(keys, Past(keys))


FeatureFamily = Callable[[History], Columns]


def with_history(df: DataFrame, skew: Skew, *families: FeatureFamily) -> DataFrame:
    """Add each family's features to a DataFrame with at most one row per race and horse.

    Groupings that are not keyed on the horse also accept duplicates and rows with a null horse.
    """
    history = History()
    features: Columns = {}
    for family in families:
        features |= family(history)
    lookback_df = with_lookbacks(
        df, skew, [group.lookback for group in history.pasts.values()]
    )
    return lookback_df.select(*df.columns, *alias_columns(features))


def compute_run_features(
    df: DataFrame,
    skew: Skew,
    *families: FeatureFamily,
    only: Column | None = None,
    keep: Sequence[str] = RUN_KEY,
) -> DataFrame:
    """Compute each family's features and return them with just the ``keep`` columns.

    ``only`` filters the output rows. Excluded rows still contribute to the history.
    """
    features_df = with_history(df, skew, *families)
    feature_cols = features_df.columns[len(df.columns) :]
    return (features_df if only is None else features_df.filter(only)).select(
        *keep, *feature_cols
    )
