import random
import re
from os.path import commonprefix

import pytest

from tests.compare import rows_of
from tests.llm import brute_force
from tickerloom.llm import jobs
from tickerloom.llm.line_dedup import find_duplicate_runs, remove_repeated_lines
from tickerloom.llm.suffix_array import build_lcp_array, build_suffix_array
from tickerloom.sources.scratch import materialize


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    rng = random.Random(6)
    prefix = "".join(rng.choices("ab", k=13))
    words = [
        prefix + "ab",
        prefix + "ba",
        prefix,
        prefix,
        "a" * 14,
        "".join(rng.choices("abc", k=30)),
    ]
    rows = [
        (doc, 0, *entry, 99)
        for doc, word in enumerate(words)
        for entry in enumerate(word)
    ]
    schema = "doc long, variant int, pos int, symbol string, tied long"
    suffixes = build_suffix_array(
        materialize(spark.createDataFrame(rows, schema), "test-symbols")
    )

    encoded_rows = rows_of(suffixes, "doc", "pos", "symbol")
    assert len({(row[3], entry[2]) for row, entry in zip(rows, encoded_rows)}) == 3
    words = [
        [symbol for doc_id, _, symbol in encoded_rows if doc_id == doc]
        for doc in range(len(words))
    ]
    sorted_suffixes = sorted(words[doc][pos:] for doc, _, pos, _, _ in rows)
    expected_ranks = [
        (doc, pos, sorted_suffixes.index(words[doc][pos:]))
        for doc, _, pos, _, _ in rows
    ]
    assert rows_of(suffixes, "doc", "pos", "rank") == expected_ranks
    assert rows_of(build_lcp_array(suffixes), "rank", "tied", "lcp") == [
        (rank, sorted_suffixes.count(suffix), len(commonprefix([previous, suffix])))
        for rank, (previous, suffix) in enumerate(
            zip([[], *sorted_suffixes], sorted_suffixes)
        )
        if suffix != previous
    ]


def test_handles_edge_case_rows(table):
    long_line = "L" * 50
    rows = [
        (1, f"a\nb\nc\n{long_line}\n{long_line[1:]}"),
        (2, "own\n a \n\n\tb\r\n\nmore\nc"),
        (3, f"{long_line[1:]}\n{long_line}\nend\n"),
        (4, "\n\nb\nc"),
        *[(5, "x\ny")] * 2,
        (None, "x\ny"),
        (6, None),
        (7, ""),
        (8, "\n \n"),
        (9, "\n".join([*map(str, range(100_000)), long_line])),
    ]
    result = remove_repeated_lines(table(rows))
    assert result.columns == [*table([]).columns, "lines_removed"]
    assert rows_of(
        result.where("edit = 'extra'"), "doc_id", "text", "lines_removed"
    ) == [
        (None, "", 2),
        (*rows[0], 0),
        (2, "own\nmore\nc", 2),
        (3, f"{long_line[1:]}\nend\n", 1),
        (4, "\n", 2),
        *[(5, "x\ny", 0)] * 2,
        (6, None, 0),
        (7, "", 0),
        (8, "\n \n", 0),
        (9, "\n".join(map(str, range(100_000))), 1),
    ]


def test_empty_input_returns_no_rows(table):
    assert rows_of(remove_repeated_lines(table([])), "text") == []


def test_duplicate_runs_report_full_length_and_first_occurrence(table):
    docs = table([(1, "top\na\nb\nc\nend"), (2, "a\nb\nc\ntop"), (3, "end\na\nb\nc")])
    runs = find_duplicate_runs(docs, min_lines=3)
    assert rows_of(
        runs, "doc", "pos", "length", "copies", "first.doc", "first.pos"
    ) == [
        (2, 0, 3, 3, 1, 1),
        (3, 1, 3, 3, 1, 1),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_overlapping_repeats_with_skew_match_brute_force(table):
    rng = random.Random(7)
    lines = ["hot", "hot", "hot", "b", "c", "", "a long line"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in range(60)]
    result = remove_repeated_lines(table(rows), min_lines=5, long_line_chars=10)
    expected = brute_force.remove_repeated_lines(rows, 5, 10)
    assert rows_of(result, "doc_id", "text", "lines_removed") == expected


def test_job_matches_brute_force_without_python_udfs(spark, data_dir, texts, plans_run):
    result = materialize(jobs.strip_repeated_lines(spark, data_dir), "test-result")
    assert rows_of(result) == brute_force.remove_repeated_lines(texts, 2, 50)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans_run)
    )
