"""Test line deduplication against a brute-force reference implementation."""

from __future__ import annotations

from collections import defaultdict

from hopspan.llm import jobs
from hopspan.llm.lines import drop_common_lines
from tests.llm import support
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    assert_same_multiset,
    documents,
    sha256,
)

FOOTER = "Subscribe to our newsletter for more Été"


def normalize_line(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_MAP)


def expected_rows(rows):
    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            ids_by_line[normalize_line(line)].add(doc_id)
    max_id_by_line = {
        key: max(ids)
        for key, ids in ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), sha256(
            "\n".join(kept_lines)
        )


def test_keeps_common_line_only_in_document_with_max_id(spark):
    short_line, rare_line = FOOTER[1:], FOOTER + "!"
    rows = [(doc_id, f"{FOOTER}\n{short_line}\n\n{rare_line}") for doc_id in range(4)]
    rows += [
        rows[0],
        (
            4,
            f"\t{FOOTER.replace('our', 'OUR')}\r\n{short_line}\n{FOOTER.lower()}\n{FOOTER}",
        ),
        (9, f"{FOOTER}\n{FOOTER}"),
        (None, f"{FOOTER}\n{rare_line}"),
    ]
    result = drop_common_lines(
        support.with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_multiset(
        [
            (row.doc_id, row.kept_text, tuple(row.dropped_lines), row.doc)
            for row in result
        ],
        [
            *[
                (doc_id, f"{short_line}\n\n{rare_line}", (0,), "mine")
                for doc_id in (0, 0, 1, 2, 3)
            ],
            (4, f"{short_line}\n{FOOTER.lower()}", (0, 3), "mine"),
            (9, f"{FOOTER}\n{FOOTER}", (), "mine"),
            (None, rare_line, (0,), "mine"),
        ],
    )


def test_job_matches_brute_force_on_sample_edge_case_and_long_texts(
    spark, small_tables, tmp_path
):
    rows = support.load_sample_texts(spark, small_tables)
    rows += [(3000 + n, f"{FOOTER}\nline {n}") for n in range(2000)]
    rows = support.with_edge_case_rows([*rows, (2999, f"{FOOTER}\nown\n" * 40_000)])
    result = jobs.line_dedup(
        spark, support.save_tables(tmp_path, documents=documents(spark, rows))
    )
    assert result.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert_same_multiset(result.collect(), expected_rows(rows))
