"""Tests for the CLI that runs the built-in jobs."""

from __future__ import annotations

import pytest

from hopspan.jobs.__main__ import find_jobs, main
from tests.odd_tables import write_tables
from tests.support import collect_rows


def test_job_writes_result_and_side_outputs(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"friendships": [("b", "a"), ("a", "b")]})
    main(
        [
            "clean_edge_file_export",
            data_dir,
            f"{tmp_path}/result",
            f"--output-dir={tmp_path}/out",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result")) == [("a", "b")]
    assert (
        "".join(part.read_text() for part in tmp_path.glob("out/edges/part-*"))
        == "a\tb\n"
    )


def test_output_dir_defaults_to_sibling_of_result_path(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"friendships": [("b", "a")]})
    main(["clean_edge_file_export", data_dir, f"{tmp_path}/result"])
    parts = tmp_path.glob("result.outputs/edges/part-*")
    assert "".join(part.read_text() for part in parts) == "a\tb\n"


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__doc__.splitlines()[0] in help_text for job in find_jobs().values())


def test_output_dir_is_rejected_for_job_without_side_outputs(capsys):
    with pytest.raises(SystemExit):
        main(["graph_vertices", "tables", "result", "--output-dir", "out"])
    assert "writes nothing" in capsys.readouterr().err
