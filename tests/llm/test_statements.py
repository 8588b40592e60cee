"""Compare each report with its DuckDB reference query on sample data and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    random_words,
)
from tests.support import assert_matches_sql, get_data_dir, run_concurrently
from touchline.llm import statements
from touchline.llm.queries import REPORTS

TABLES = ("documents", "pages", "benchmark", "embeddings")

# Each report's reference query, and the columns excluded because they come from a model or a fuzzy match.
REFERENCE_SQL = {
    "near_duplicate_report": (statements.NEAR_DUPLICATE_GROUPS_SQL, []),
    "license_report": (statements.LICENSE_NAMES_SQL, ["labels", "score"]),
    "archive_report": (statements.ARCHIVE_RECORDS_SQL, []),
    "contamination_report": (statements.EXACT_CONTAMINATION_SQL, ["n_near_items"]),
    "quality_report": (statements.TEXT_STATISTICS_SQL, ["kept", "log_ratio"]),
    "hard_negative_report": (statements.HARD_NEGATIVES_SQL, []),
    "search_report": (statements.BEST_MATCHES_SQL, []),
}


def write_edge_case_tables(folder):
    leaked_text = random_text("benchmark", 25)
    words = random_words("copied", 120)
    near_duplicates = [
        " ".join(apply_random_edits(words, seed, seed // 2)) for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *near_duplicates,
        f"{leaked_text.upper()}, {leaked_text}",
        "MIT-License\nGeneral Public License\nMIT-License",
    ]
    ids = list(range(len(texts)))
    vectors = [
        [1.0, 0.5],
        None,
        [],
        [None],
        [float("nan")],
        [0.7],
        *([i / 10, 0.25] for i in range(12)),
    ]
    tables = {
        "embeddings": {
            "vec_id": ids[:18],
            "embedding": vectors,
            "label": [0, 1, 0, 1, 0, 1, None, 1, 0] * 2,
        },
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": pa.nulls(len(ids), pa.string()),
            "html": texts,
        },
        "benchmark": {
            "item_id": [2, 10, 11, 12, 13],
            "text": [leaked_text, leaked_text, "ab AB", "--", None],
        },
        "labels": {"doc_id": [20], "quality": [1], "toxic": [0]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["sample", "odd"])
def reported(request, spark, tmp_path_factory):
    folder = (
        get_data_dir("sf0.01")
        if request.param == "sample"
        else write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )
    return folder, run_concurrently(
        spark,
        REFERENCE_SQL,
        lambda name: REPORTS[name](spark.newSession(), folder).toArrow(),
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_reference_sql(reported, name):
    (folder, results), (sql, excluded_columns) = reported, REFERENCE_SQL[name]
    ctes = ", ".join(
        f"{table} AS (FROM '{folder}/{table}.parquet')" for table in TABLES
    )
    actual = results[name].result().drop_columns(excluded_columns)
    assert_matches_sql(
        actual, get_data_dir("sf0.001"), f"WITH {ctes} SELECT * FROM ({sql})"
    )
