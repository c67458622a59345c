"""Fault injection check that an interrupted rebuild can resume on this cluster and storage.

It uses the full rebuild's phase runner with only a few features, so it is cheap to run.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furlong.features.career import career_record, tipping_error
from furlong.features.pace import finishing_kick
from furlong.functions.racing import RUN_KEY
from furlong.jobs.phases import Phase, run_phases
from furlong.jobs.runlog import RunLog
from furlong.jobs.versions import REBUILT
from furlong.operators.history import with_history
from furlong.plans.leakage import require_no_leaks, without_leaks
from furlong.sources.store import TableStore
from furlong.sources.tables import FolderTables, RacingTables
from furlong.sources.views import runs

CAREER_COLUMNS = (*RUN_KEY, "final_position", "total_races")
PASSTHROUGH_COLUMNS = ("race_date", "location", "race_distance", "total_runners")
CALL_COLUMNS = ("position_800m", "position_400m")
ERROR_COLUMNS = ("horse_model_pos_error", "pos_volatility_800")


class InjectedFailure(RuntimeError):
    """Raised to simulate a failure during a rebuild phase."""


def drill_phases(tables: RacingTables) -> list[Phase]:
    """Return minimal rebuild phases: career counts, two history features and leakage removal."""

    def build_career_counts(_: None) -> DataFrame:
        df = with_history(runs(tables), tables.skew, career_record)
        return df.select(*CAREER_COLUMNS, *PASSTHROUGH_COLUMNS, *CALL_COLUMNS)

    def add_error_features(base_df: DataFrame) -> DataFrame:
        df = with_history(base_df, tables.skew, tipping_error, finishing_kick)
        return df.select(*base_df.columns, *ERROR_COLUMNS)

    return [
        Phase("phase1", build_career_counts),
        Phase("phase2", add_error_features),
        Phase("phase3", without_leaks, check=require_no_leaks, only_selects=True),
    ]


def inject_failure(phases: list[Phase], name: str) -> list[Phase]:
    """Return the phases with the named one set to fail after writing but before committing."""

    def fail(_: DataFrame) -> None:
        raise InjectedFailure(f"stopped during {name}")

    return [
        replace(phase, check=fail) if phase.name == name else phase for phase in phases
    ]


def resume_stopped_rebuild(
    spark: SparkSession, folder: str, fail_at: str = "phase2"
) -> DataFrame:
    """Interrupt a rebuild, resume it and return the table with per-phase attempt numbers."""
    phases = drill_phases(FolderTables(spark, folder))
    store = TableStore.scratch(spark, "restart-drill")
    with suppress(InjectedFailure):
        run_phases(
            store,
            REBUILT,
            inject_failure(phases, fail_at),
            RunLog(store, "restart_drill"),
        )

    reopened = TableStore(spark, store.root)
    attempts = run_phases(
        reopened, REBUILT, phases, RunLog(reopened, "restart_drill"), resume=True
    )
    return reopened.read(REBUILT).select(
        *CAREER_COLUMNS,
        *ERROR_COLUMNS,
        *(
            lit(attempts[name]).alias(f"{name}_attempt")
            for name in ("phase1", "phase2")
        ),
    )
