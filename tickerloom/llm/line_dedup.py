"""Deduplicate runs of lines with a suffix array over line ids, using only DataFrame functions.

Only 128-bit line hashes are shuffled, not the texts. A unique line cannot be part of a repeat, so
it just terminates the preceding suffixes, and the suffix array covers only the repeated lines.

Lines are compared after trimming spaces, tabs and carriage returns. Blank lines are not counted and
are kept or removed with the preceding line. Occurrences are ordered by doc_id (nulls last), then by
line position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    left,
    length,
    lit,
    lpad,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tickerloom.llm.columns import broadcast_if_small, let, unique_column_name
from tickerloom.llm.suffix_array import (
    POSITION_KEYS,
    SEQUENCE_KEYS,
    build_lcp_array,
    find_lcp_intervals,
    build_suffix_array,
)
from tickerloom.operators.skew import salted_join, with_group_aggregates
from tickerloom.sources.scratch import materialize

MIN_LINES, LONG_LINE_CHARS = 2, 50

_NEWLINE_BEFORE_NONBLANK_PATTERN = r"\n(?=[ \t\r]*+[^\n])"
_MAX_DOC_ID = (1 << 63) - 1


def _sequence_key(doc_id: str, text: str) -> list[Column]:
    """Build the document key. The text hash distinguishes texts with a null or duplicate id."""
    non_null_id = coalesce(col(doc_id).cast("long"), lit(_MAX_DOC_ID))
    return [non_null_id, xxhash64(col(text))]


def _find_repeated_lines(
    docs: DataFrame, doc_id: str, text: str, long_line_chars: int
) -> DataFrame:
    line = col("line")
    keyed_docs = docs.select(*_sequence_key(doc_id, text), col(text)).toDF(
        *SEQUENCE_KEYS, "text"
    )
    lines = (
        keyed_docs.select(
            *SEQUENCE_KEYS, posexplode(split("text", _NEWLINE_BEFORE_NONBLANK_PATTERN))
        )
        .withColumn("line", btrim(substring_index("col", "\n", 1), lit(" \t\r")))
        .filter(line != "")
        .select(
            *POSITION_KEYS,
            xxhash64(line).alias("high"),
            xxhash64(lit(1), line).alias("low"),
            (length(left(line, lit(long_line_chars))) == long_line_chars).alias(
                "is_long"
            ),
        )
    )
    lines_with_counts = with_group_aggregates(
        materialize(lines, "lines"), ["high", "low"], POSITION_KEYS, tied=count("*")
    )
    symbol = unhex(concat(F.hex("high"), lpad(F.hex("low"), 16, "0"))).alias("symbol")
    repeated_lines = lines_with_counts.filter(col("tied") > 1).select(
        *POSITION_KEYS, symbol, "tied", "is_long"
    )
    return materialize(repeated_lines, "repeated-lines")


def find_duplicate_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_chars: int = LONG_LINE_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the start position of each run of lines that duplicates an earlier run.

    A run qualifies if it has at least ``min_lines`` lines, or starts with a line of at least
    ``long_line_chars`` characters. Each row contains the position, the ``length`` of the prefix
    common to all ``copies``, and the position of the ``first`` occurrence. Runs may overlap.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    suffixes = build_suffix_array(
        _find_repeated_lines(docs, doc_id, text, long_line_chars)
    )
    depths = array(lit(min_lines), when(col("is_long"), 1).otherwise(min_lines))
    intervals = find_lcp_intervals(build_lcp_array(suffixes, "is_long"), depths)
    runs = salted_join(
        suffixes.select("rank", *POSITION_KEYS), intervals, ["rank"], POSITION_KEYS
    )
    return runs.filter(struct(*POSITION_KEYS) != col("first")).drop("rank")


def _merge_runs_into_edits(runs: DataFrame) -> DataFrame:
    """Merge each document's runs into the ranges to keep: ``gaps`` and the ``tail`` start."""
    run_end = col("pos") + col("length")
    preceding_rows = (
        Window.partitionBy(*SEQUENCE_KEYS)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct("start", (col("pos") - col("start")).alias("length"))
    gaps = collect_list(when(col("pos") > col("start"), gap))
    return (
        runs.withColumn("start", coalesce(F.max(run_end).over(preceding_rows), lit(0)))
        .groupBy(*SEQUENCE_KEYS)
        .agg(sort_array(gaps).alias("gaps"), F.max(run_end).alias("tail"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_chars: int = LONG_LINE_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate lines from the texts, and add or replace ``lines_removed``.

    A line is removed if it is part of a run of at least ``min_lines`` lines that occurs earlier, in
    this or any other document, or if it occurs earlier and has at least ``long_line_chars``
    characters. First occurrences are always kept, as are short lines that repeat in isolation.

    All rows and other columns are preserved, even if the text ends up empty. Null and empty texts
    are unchanged. Rows with the same id and text count as one document and get the same result.
    """
    runs = find_duplicate_runs(docs, min_lines, long_line_chars, doc_id, text)
    edits = materialize(_merge_runs_into_edits(runs), "line-edits")
    n_ranges = edits.agg(F.sum(size("gaps") + 1)).first()[0] or 0
    edit_col_name = unique_column_name(docs, "edit")
    edit = col(edit_col_name)

    def apply_edit(lines: Column) -> Column:
        gap_lines = transform(
            edit["gaps"], lambda gap: F.slice(lines, gap["start"] + 1, gap["length"])
        )
        retained_lines = concat(
            flatten(gap_lines), F.slice(lines, edit["tail"] + 1, size(lines))
        )
        n_removed = size(lines) - size(retained_lines)
        return struct(
            array_join(retained_lines, "\n").alias("text"), n_removed.alias("n_removed")
        )

    join_condition = [
        key == edit[field]
        for key, field in zip(_sequence_key(doc_id, text), SEQUENCE_KEYS)
    ]
    edit_structs = broadcast_if_small(
        edits.select(struct("*").alias(edit_col_name)), n_ranges
    )
    edit_result = when(
        edit.isNotNull(),
        let(split(col(text), _NEWLINE_BEFORE_NONBLANK_PATTERN), apply_edit),
    )
    output_columns = {
        text: coalesce(edit["text"], col(text)),
        "lines_removed": zeroifnull(edit["n_removed"]),
    }
    joined = docs.join(edit_structs, join_condition, "left")
    return (
        joined.withColumn(edit_col_name, edit_result)
        .withColumns(output_columns)
        .drop(edit_col_name)
    )
