"""Brute-force reference implementations used to verify the corpus operators."""

import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER_TABLE))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def near_duplicates(
    docs: list[tuple], size: int, similarity_pct: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        passes_size_filter = (
            100 * min(len(left), len(right))
            >= similarity_pct * max(len(left), len(right))
            > 0
        )
        if passes_size_filter and 100 * len(left & right) >= similarity_pct * len(
            left | right
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingle_sets
    )


def remove_repeated_lines(
    docs: list[tuple], min_lines: int, long_line_chars: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        blocks = []
        for line in (text or "").split("\n"):
            if line.strip(" \t\r") or not blocks:
                blocks.append([])
            blocks[-1].append(line)
        keys = [block[0].strip(" \t\r") for block in blocks]
        duplicate_indices = set()
        for start, key in enumerate(keys):
            for length in {min_lines, 1 if len(key) >= long_line_chars else min_lines}:
                run = tuple(keys[start : start + length])
                if key and len(run) == length:
                    if run in seen:
                        duplicate_indices.update(range(start, start + length))
                    seen.add(run)
        kept_lines = [
            line
            for i, block in enumerate(blocks)
            if i not in duplicate_indices
            for line in block
        ]
        result.append((doc_id, text and "\n".join(kept_lines), len(duplicate_indices)))
    return result


def nearest(vectors: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    vectors_by_id, result = dict(vectors), []
    for query_id in sorted(query_ids):
        scored = []
        for vec_id, vector in vectors:
            score = 0.0
            for a, b in zip(vectors_by_id[query_id], vector):
                score += a * b
            if vec_id != query_id:
                scored.append((-score, vec_id))
        top_k = enumerate(sorted(scored)[:k], 1)
        result += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return result
