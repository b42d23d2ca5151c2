import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_tables_equal, rows_of, run_sql
from tickerloom.llm import golomb, jobs, jobs_sql
from tickerloom.llm.exact_dedup import exact_duplicates, mark_duplicate_candidates


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9), max_size=40).map(sorted))
@settings(max_examples=200, deadline=None, database=None)
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_code_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


def test_groups_edge_case_rows(table):
    long_text = "x" * 3_000_000
    rows = [
        (1, "Abc"),
        (2, "aBC"),
        (None, "abc"),
        (3, "É"),
        (4, "é"),
        (5, None),
        (6, ""),
    ]
    rows += [(7, "twice"), (7, "twice"), (None, "?")]
    rows += [(8, long_text), (9, long_text.upper()), (10, f"{long_text} ")]
    assert rows_of(exact_duplicates(table(rows)).drop("sha256")) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        *[(7, 7, 2, True)] * 2,
        (8, 9, 2, False),
        (9, 9, 2, True),
        (10, 10, 1, True),
    ]
    assert (
        rows_of(exact_duplicates(table(rows[:2]), fold_case=False), "kept")
        == [(True,)] * 2
    )
    assert rows_of(exact_duplicates(table([]))) == []


@pytest.fixture
def lopsided() -> list[tuple[int, str]]:
    rng = random.Random(3)
    return [
        (i, "hot" if i % 3 == 0 else str(rng.randrange(9_000))) for i in range(3_000)
    ]


def test_fingerprint_collisions_do_not_affect_results(table, lopsided):
    groups = defaultdict(list)
    for doc_id, text in lopsided:
        groups[text].append(doc_id)
    expected = [
        (doc_id, groups[text][-1], len(groups[text])) for doc_id, text in lopsided
    ]
    result = exact_duplicates(
        table(lopsided), clash_rate=1.0, fingerprints_per_owner=100
    )
    assert rows_of(result, "doc_id", "keep_id", "group_size") == expected


def test_few_unique_texts_are_shuffled(table, lopsided):
    marked = mark_duplicate_candidates(
        table(lopsided).select("doc_id", "text"), True, 0.001, 500
    )
    texts = [text for _, text in lopsided]
    duplicate_ids = {(doc_id,) for doc_id, text in lopsided if texts.count(text) > 1}
    candidate_ids = set(rows_of(marked.filter("text IS NOT NULL"), "doc_id"))
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) <= 10


def test_job_matches_sql(spark, data_dir):
    expected = run_sql(data_dir, jobs_sql.EXACT_DUPLICATES)
    assert_tables_equal(jobs.find_exact_duplicates(spark, data_dir), expected)
