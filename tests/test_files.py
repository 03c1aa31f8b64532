"""Tests for edge list and neighborhood file I/O. Malformed lines are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from hopspan import (
    file_job,
    neighborhoods,
    read_edge_list,
    read_neighborhoods,
    run_neighborhood_job,
    write_edge_list,
    write_neighborhoods,
)
from hopspan.__main__ import main
from hopspan.jobs.neighborhoods import paged_adjacency_export
from tests.support import (
    chain,
    expected_distance_rows,
    make_edge_df,
    links,
    collect_rows,
)

SOCIAL_EDGES = (
    "david-paula david-kim kim-tim tim-paula ann-tim watson-david mary-watson"
)


def write_text_file(directory, content):
    path = directory / "input.tsv"
    path.write_bytes(content.encode())
    return str(path)


def write_edge_file(directory, edges):
    return write_text_file(directory, "\n".join("\t".join(edge) for edge in edges))


def read_output_lines(output_dir):
    parts = sorted(output_dir.glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def test_job_writes_sorted_lines_with_distances(spark, tmp_path):
    run_neighborhood_job(
        spark, write_edge_file(tmp_path, links(SOCIAL_EDGES)), 2, str(tmp_path / "out")
    )
    assert [line.split("\t") for line in read_output_lines(tmp_path / "out")] == [
        ["ann", "kim,2", "paula,2", "tim,1"],
        ["david", "kim,1", "mary,2", "paula,1", "tim,2", "watson,1"],
        ["kim", "ann,2", "david,1", "paula,2", "tim,1", "watson,2"],
        ["mary", "david,2", "watson,1"],
        ["paula", "ann,2", "david,1", "kim,2", "tim,1", "watson,2"],
        ["tim", "ann,1", "david,2", "kim,1", "paula,1"],
        ["watson", "david,1", "kim,2", "mary,1", "paula,2"],
    ]


def test_cli_ids_only_flag_omits_distances(spark, tmp_path):
    main(
        [
            write_edge_file(tmp_path, links("a-b b-c z-z")),
            "2",
            str(tmp_path / "out"),
            "--ids-only",
        ]
    )
    assert read_output_lines(tmp_path / "out") == [
        "a\tb\tc",
        "b\ta\tc",
        "c\ta\tb",
        "z\t",
    ]


@pytest.mark.parametrize("k", [1, 2])
def test_output_is_sorted_across_part_files(spark, tmp_path, monkeypatch, k):
    monkeypatch.setattr("hopspan.plans.partitioning.MOST_ROWS_PER_TASK", 100)
    run_neighborhood_job(
        spark, write_edge_file(tmp_path, chain(300)[::-1]), k, str(tmp_path / "out")
    )
    assert len(list((tmp_path / "out").glob("part-*"))) > 3
    ids = [line.split("\t")[0] for line in read_output_lines(tmp_path / "out")]
    assert ids == [f"v{i:05d}" for i in range(301)]


def test_job_fails_before_writing_if_output_path_exists(spark, tmp_path):
    input_path = write_text_file(tmp_path, "a\tb\nbroken")
    (tmp_path / "out").mkdir()
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        run_neighborhood_job(spark, input_path, 1, str(tmp_path / "out"))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_existing_page_table_is_not_overwritten(spark, small_tables, tmp_path):
    (tmp_path / "pages").mkdir()
    with pytest.raises(FileExistsError):
        paged_adjacency_export(spark, small_tables, str(tmp_path))


def test_rejected_lines_are_written_alongside_output(spark, tmp_path):
    run_neighborhood_job(
        spark, write_text_file(tmp_path, 'a\tb\nc d\n \t\n""\te'), 1, f"{tmp_path}/out"
    )
    assert read_output_lines(tmp_path / "out") == ["a\tb,1", "b\ta,1"]
    rejected = collect_rows(spark.read.parquet(f"{tmp_path}/out.rejected"))
    assert rejected == [("c d", None, "c d"), (None, "e", '""\te')]


@pytest.mark.parametrize("line", ["c", "\tb", "a\t"])
def test_strict_mode_fails_on_malformed_line(spark, tmp_path, line):
    input_path = write_text_file(tmp_path, f"a\tb\n{line}")
    with pytest.raises(PySparkException, match="missing or empty end"):
        run_neighborhood_job(spark, input_path, 1, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_read_edge_list_preserves_field_values(spark, tmp_path):
    content = 'src\tdst\r\n\n007\t7\n a \t#b\textra\n"c\td"\t"e"\nf"g\t"h\n'
    assert collect_rows(read_edge_list(spark, write_text_file(tmp_path, content))) == [
        ("src", "dst"),
        ("007", "7"),
        (" a ", "#b"),
        ("c\td", "e"),
        ('f"g', '"h'),
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    run_neighborhood_job(spark, write_text_file(tmp_path, ""), 2, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == []


def test_edge_list_round_trips_valid_edges_and_rejects_invalid(spark, tmp_path):
    valid_edges = [(" a", "007"), ("#b", "b\\"), ("loop", "loop")]
    invalid_edges = [(None, "a"), (" ", "a"), ("a", 'q"'), ("a\tb", "c"), ("a", "b\r")]
    edges_df = make_edge_df(
        spark, valid_edges + [pair[::-1] for pair in valid_edges] + invalid_edges
    )
    write_edge_list(edges_df, f"{tmp_path}/edges", f"{tmp_path}/unfit")
    assert (
        sorted(collect_rows(read_edge_list(spark, f"{tmp_path}/edges"))) == valid_edges
    )
    assert set(collect_rows(spark.read.parquet(f"{tmp_path}/unfit"))) == set(
        invalid_edges
    )


def test_edge_list_round_trips_ids_with_leading_bom(spark, tmp_path):
    edges = [("\N{BYTE ORDER MARK}a", "\N{BYTE ORDER MARK}b")]
    write_edge_list(
        make_edge_df(spark, edges), f"{tmp_path}/edges", f"{tmp_path}/unfit"
    )
    assert collect_rows(read_edge_list(spark, f"{tmp_path}/edges")) == edges


def test_neighborhood_files_round_trip_to_distance_table(spark, tmp_path):
    edges = [("a,1", " b "), (" b ", ""), ("", "c,"), ("z", "z")]
    write_neighborhoods(neighborhoods(make_edge_df(spark, edges), 2), f"{tmp_path}/out")
    loaded = collect_rows(read_neighborhoods(spark, f"{tmp_path}/out"))
    assert sorted(loaded) == expected_distance_rows(edges, 2, least=1)


@pytest.mark.parametrize("tokens", ["b", "b,", "b,1.5", "b,1\t"])
def test_read_neighborhoods_fails_on_token_without_integer_distance(
    spark, tmp_path, tokens
):
    with pytest.raises(PySparkException, match="whole number"):
        read_neighborhoods(spark, write_text_file(tmp_path, f"a\t{tokens}")).collect()


@pytest.mark.parametrize("failing", ["neighborhoods", "write_neighborhoods"])
def test_failed_job_leaves_no_partial_output_and_can_be_retried(
    spark, tmp_path, monkeypatch, failing
):
    input_path = write_edge_file(tmp_path, [("a", "b"), ("no end",)])
    original_step = getattr(file_job, failing)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(file_job, failing, lambda *args: (original_step(*args), 1 / 0))
        run_neighborhood_job(spark, input_path, 2, f"{tmp_path}/out")
    assert [path.name for path in tmp_path.iterdir()] == ["input.tsv"]
    run_neighborhood_job(spark, input_path, 2, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["a\tb,1", "b\ta,1"]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out.rejected")) == [
        ("no end", None, "no end")
    ]
