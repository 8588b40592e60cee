import pytest

from tests.support import get_data_dir, rows
from touchline.cli import main
from touchline.plans import get_query_catalogue
from touchline.sinks.published import read_published
from touchline.sources.tables import read_table


def test_list_prints_every_query_with_its_docstring(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in get_query_catalogue().items()
    )


def test_run_prints_league_table_sorted_by_position(capsys):
    main(["run", "league_table", get_data_dir("sf0.001"), "--rows", "3"])
    lines = [
        line.split("|")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert [line[2].strip() for line in lines] == ["position", "1", "2", "3"]


def test_publish_from_jsonl_matches_direct_run(spark, tmp_path, output):
    sample_dir = get_data_dir("sf0.001")
    jsonl_dir = str(tmp_path / "lines")
    save_dir = str(tmp_path / "saved")
    read_table(spark, sample_dir, "payloads").write.json(jsonl_dir)
    main(["publish", jsonl_dir, output, "--format", "jsonl"])
    main(
        [
            "run",
            "league_table",
            sample_dir,
            "--save",
            save_dir,
            "--output",
            str(tmp_path / "reports"),
        ]
    )
    assert (
        rows(read_published(spark, output, "league_table"))
        == rows(spark.read.parquet(save_dir))
        != []
    )


def test_run_rejects_output_option_when_it_would_be_ignored(output):
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "team_form", get_data_dir("sf0.001"), "--output", output])
