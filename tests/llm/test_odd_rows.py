"""Test every report and pipeline stage on nulls, duplicates, column name conflicts, long texts and empty tables."""

import re
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import get_physical_plan, recorded_plans, run_concurrently
from touchline.llm.queries import REPORTS
from touchline.operators import skew

STAGES = dict(corpus_pipeline.STAGES)
NATIVE_REPORTS = ["quality_report", "contamination_report", "secret_report"]
NATIVE_REPORTS += ["quality_rules", "benchmark_decontamination", "secret_scans"]
RANKING_REPORTS = ["hard_negative_report", "search_report"]

CONFLICTING_COLUMNS = "count row words size start length spans kept digest component_id n_hit n_words n_bytes owner score rank"
LONG_TEXT_WORDS = 400_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(1, 80),
    random_text(1, 80),
    random_text("long", LONG_TEXT_WORDS),
    "z" * 300_000,
]
IDS = list(range(len(TEXTS)))
LONG_DOC_ID = len(TEXTS) - 2


def make_edge_case_tables():
    """Build tables with each text duplicated, a conflicting text that deduplication should drop, and a null id."""
    ids = pa.array([*IDS, *IDS, LONG_DOC_ID, None])
    texts = pa.array([*TEXTS, *TEXTS, "A lesser text", "No id"])
    nullable_strings = pa.array(["en", None] * (len(IDS) + 1))
    extra_columns = {
        name: pa.array(range(len(ids)))
        for name in ["n_chars", *CONFLICTING_COLUMNS.split()]
    }
    vectors = [
        None if vec_id is None or vec_id == 2 else [1 - vec_id / 20]
        for vec_id in ids.to_pylist()
    ]
    labels = [
        None if vec_id is None or vec_id == 4 else vec_id % 2
        for vec_id in ids.to_pylist()
    ]
    return {
        "embeddings": pa.table(
            {"vec_id": ids, "embedding": vectors, "label": labels, **extra_columns}
        ),
        "documents": pa.table(
            {
                "doc_id": ids,
                "text": texts,
                "lang": nullable_strings,
                "source": nullable_strings,
                **extra_columns,
            }
        ),
        "pages": pa.table(
            {"page_id": ids, "url": nullable_strings, "html": texts, **extra_columns}
        ),
        "labels": pa.table(
            {
                "doc_id": [LONG_DOC_ID, LONG_DOC_ID, 9, None],
                "quality": [1, 1, None, 1],
                "toxic": [None, 0, 0, 0],
            }
        ),
        "benchmark": pa.table(
            {
                "item_id": [1, 1, None, 2],
                "text": ["x", "x", "x", None],
                "doc_id": [0] * 4,
            }
        ),
    }


def run_reports_and_stages(spark, folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")

    def run_query(name):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        result_df = (
            REPORTS[name](spark, str(folder))
            if name in REPORTS
            else STAGES[name](spark, docs, str(folder))
        )
        return result_df.toArrow(), [get_physical_plan(result_df), *plans[name]]

    with recorded_plans(spark) as plans:
        return run_concurrently(spark, [*REPORTS, *STAGES], run_query)


@pytest.fixture(scope="module")
def on_odd(spark, tmp_path_factory):
    """Run on the edge-case tables with every lookup treated as too large to broadcast, as on a large corpus."""
    with mock.patch.object(skew, "MOST_BROADCAST_ROWS", 0):
        return run_reports_and_stages(
            spark, tmp_path_factory.mktemp("odd"), make_edge_case_tables()
        )


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables().items()
    }
    return run_reports_and_stages(spark, tmp_path_factory.mktemp("empty"), empty_tables)


def test_ranking_reports_include_each_valid_row_once(on_odd):
    triplets, matches = (
        on_odd[name].result()[0].to_pylist() for name in RANKING_REPORTS
    )
    assert sorted(
        row["negative_id"] for row in triplets if row["positive_id"] == 6
    ) == [9, 11]
    assert [(row["item_id"], row["rank"], row["doc_id"]) for row in matches] == [
        (1, 1, TEXTS.index("x"))
    ]


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in RANKING_REPORTS]
)
def test_report_includes_each_document_once(on_odd, name):
    actual = on_odd[name].result()[0].to_pylist()
    assert (
        sorted(
            row.get("doc_id", row.get("page_id"))
            for row in actual
            if not row.get("start")
        )
        == IDS
    )
    (long_doc,) = (
        row
        for row in actual
        if row.get("doc_id", row.get("page_id")) == LONG_DOC_ID and not row.get("start")
    )
    assert long_doc.get("n_words", LONG_TEXT_WORDS) == LONG_TEXT_WORDS
    assert (
        long_doc.get("n_bytes", len(TEXTS[LONG_DOC_ID]))
        == long_doc.get("payload_bytes", len(TEXTS[LONG_DOC_ID]))
        == len(TEXTS[LONG_DOC_ID])
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [9, 10, LONG_DOC_ID]),
        ("ngram_jaccard_join", [doc_id for doc_id in IDS if doc_id != 10]),
        (
            "benchmark_decontamination",
            [doc_id for doc_id in IDS if TEXTS[doc_id] != "x"],
        ),
        ("secret_scans", IDS),
    ],
)
def test_stage_preserves_schema_and_text_of_retained_documents(on_odd, name, kept):
    actual = on_odd[name].result()[0].sort_by("doc_id")
    assert actual.schema == make_edge_case_tables()["documents"].schema
    assert actual.select(["doc_id", "text"]).to_pylist() == [
        {"doc_id": doc_id, "text": TEXTS[doc_id]} for doc_id in kept
    ]


def test_packing_stage_matches_packing_report(on_odd):
    report, stage = (on_odd[name].result()[0] for name in ("packing_report", "packing"))
    sort_keys = [("doc_id", "ascending"), ("start", "ascending")]
    assert (
        stage.select(report.column_names)
        .sort_by(sort_keys)
        .equals(report.sort_by(sort_keys))
    )


@pytest.mark.parametrize("name", [*REPORTS, *STAGES])
def test_empty_input_returns_no_rows_with_same_schema(on_odd, on_empty, name):
    actual = on_empty[name].result()[0]
    assert (len(actual), actual.schema) == (0, on_odd[name].result()[0].schema)


@pytest.mark.parametrize("name", [*REPORTS, *STAGES])
def test_plans_avoid_cross_joins_and_row_udfs_and_native_plans_avoid_python(
    on_odd, name
):
    forbidden_pattern = (
        "Cartesian|NestedLoop|BatchEvalPython"
        + "|Python|Pandas|Arrow|RDD" * (name in NATIVE_REPORTS)
    )
    assert not re.findall(forbidden_pattern, "\n".join(on_odd[name].result()[1]))
