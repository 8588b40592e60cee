import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import make_corpus
from tests.support import rows
from touchline.llm.stages import count_documents_by_stage, resume_pipeline


@pytest.fixture
def data(tmp_path):
    make_corpus(list("abcdef")).write.parquet(f"{tmp_path}/data/documents.parquet")
    return f"{tmp_path}/data"


def make_filter_stages(executed, **conditions):
    """Build one filter stage per condition. Each stage appends its name to ``executed`` when it runs."""

    def make_stage(name):
        def apply_filter(spark, documents, folder):
            executed.append(name)
            return documents.filter(conditions[name])

        return name, apply_filter

    return [make_stage(name) for name in conditions]


def test_resumes_from_failed_stage_after_write_failure(spark, data, output):
    executed = []
    failing_condition = F.assert_true(F.col("doc_id") < 5).isNull()
    with pytest.raises(PySparkException):
        resume_pipeline(
            spark,
            make_filter_stages(
                executed, first="doc_id > 0", second=failing_condition, third="false"
            ),
            data,
            output,
        )
    stages = make_filter_stages(
        executed, first="doc_id > 0", second="doc_id < 3", third="false"
    )
    results = resume_pipeline(spark, stages, data, output)
    assert rows(results["second"]) == [(1, "b"), (2, "c")]
    assert rows(count_documents_by_stage(results)) == [
        (1, "first", 5),
        (2, "second", 2),
        (3, "third", 0),
    ]
    assert resume_pipeline(spark, stages, data, output)["third"].columns == [
        "doc_id",
        "text",
    ]
    assert executed == ["first", "second", "second", "third"]


@pytest.mark.parametrize("table", ["documents", "benchmark"])
def test_new_input_files_rerun_all_stages(spark, data, output, table):
    executed = []
    resume_pipeline(
        spark, make_filter_stages(executed, first="true", second="true"), data, output
    )
    make_corpus(["g"]).write.parquet(f"{data}/{table}.parquet", mode="append")
    resume_pipeline(
        spark, make_filter_stages(executed, first="true", second="true"), data, output
    )
    assert executed == ["first", "second"] * 2


def test_replacing_stage_reruns_only_it_and_downstream_stages(spark, data, output):
    executed = []
    resume_pipeline(
        spark,
        make_filter_stages([], first="true", lenient="true", last="true"),
        data,
        output,
    )
    results = resume_pipeline(
        spark,
        make_filter_stages(executed, first="true", strict="doc_id = 4", last="true"),
        data,
        output,
    )
    assert (executed, rows(results["last"])) == (["strict", "last"], [(4, "e")])
