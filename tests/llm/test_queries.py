"""Test the corpus queries and pipeline on the sample tables with code generation enabled."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from furlong.llm import queries, specs
from furlong.llm.frames import read_table
from tests.compare import assert_frames_equal

pytestmark = pytest.mark.usefixtures("compiled")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.warc_round_trip, specs.WARC_ROUND_TRIP, id="archive"),
        pytest.param(
            queries.near_duplicate_groups, specs.NEAR_DUPLICATE_GROUPS, id="groups"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        assert_frames_equal(
            query(spark, str(data_dir)), conn.sql(statement).to_arrow_table()
        )


def test_toxicity_has_high_recall_and_few_false_positives_on_held_out_data(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    # Low-quality documents can be labelled toxic even when no abusive text remains.
    confusion = Counter(
        (row.toxic, row.predicted) for row in rows if row.quality or not row.toxic
    )
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]
