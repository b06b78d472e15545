"""Line-level deduplication: remove boilerplate lines that appear on many distinct sites.

Lines are matched exactly by 64-bit hash, so detection shuffles only hashes, not text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    every,
    hll_sketch_agg,
    hll_sketch_estimate,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from siltless.llm.expressions import has_word, let
from siltless.operators.joins import Lookup, lookup_join
from siltless.runtime.scratch import scratch_tables

# Estimates within this many standard errors of the threshold are recounted exactly.
_ERROR_MARGIN_FACTOR = 6

# Identifies rows even with null or duplicate ids. Rows with the same key lose the same lines.
_ROW_KEY = ("id_hash", "text_hash")


def find_boilerplate(
    docs: DataFrame,
    least_sites: int = 5,
    sketch_bits: int = 10,
    text: str = "text",
    site: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return one row for each line that appears on at least ``least_sites`` distinct sites.

    The columns are ``line_hash``, ``occurrences``, ``first_doc_id`` (the minimum id), ``n_sites``
    and ``is_exact`` (whether ``n_sites`` is exact). Sites are counted with a HyperLogLog sketch of
    ``2 ** sketch_bits`` registers. Sketches are merged map-side, so even a line on every page
    shuffles only one sketch per task. Lines estimated near the threshold are counted exactly.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_lines(docs, text, site, doc_id))
        return _build_boilerplate_lookup(lines, least_sites, sketch_bits).rows


def remove_boilerplate(
    docs: DataFrame,
    least_sites: int = 5,
    spare_originals: bool = False,
    sketch_bits: int = 10,
    text: str = "text",
    site: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate`` from each text and append ``n_removed_lines``.

    With ``spare_originals``, a document that would lose all its lines keeps those that appear in no
    document with a smaller id. This retains one copy of an article syndicated across many sites.

    All rows are preserved, including duplicates. Texts are split on ``\\n``. Lines without words are
    never removed, so null and empty texts are unchanged. Null sites are not counted and a null id
    is never the first occurrence, but boilerplate is still removed from those rows.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_lines(docs, text, site, doc_id))
        annotated_lines = lookup_join(
            lines, _build_boilerplate_lookup(lines, least_sites, sketch_bits)
        )
        is_boilerplate = isnotnull("n_sites")
        position = col("position")
        positions = collect_set(when(is_boilerplate, position))
        if spare_originals:
            is_first = ifnull(col("doc_id") == col("first_doc_id"), lit(False))
            duplicate_positions = collect_set(
                when(is_boilerplate & ~is_first, position)
            )
            positions = when(every(is_boilerplate), duplicate_positions).otherwise(
                positions
            )
        positions_per_row = annotated_lines.groupBy(*_ROW_KEY).agg(
            positions.alias("positions")
        )
        removal_lookup = Lookup.of(
            positions_per_row.where(size("positions") > 0), _ROW_KEY
        )

    joined = lookup_join(
        docs.select(struct("*").alias("row"), *_row_key(doc_id, text)), removal_lookup
    )
    raw_text = col("row")[text]
    cleaned_text = when(isnull("positions"), raw_text).otherwise(
        _remove_lines(raw_text, col("positions"))
    )
    n_removed = zeroifnull(array_size("positions")).cast("long")
    cleaned_row = (
        col("row").withField(text, cleaned_text).withField("n_removed_lines", n_removed)
    )
    return joined.select(inline(array(cleaned_row)))


def _row_key(doc_id: str, text: str) -> list[Column]:
    return [
        xxhash64(column).alias(name) for column, name in zip((doc_id, text), _ROW_KEY)
    ]


def _lines(docs: DataFrame, text: str, site: str, doc_id: str) -> DataFrame:
    split_docs = docs.select(
        *_row_key(doc_id, text),
        col(doc_id).alias("doc_id"),
        when(isnotnull(site), xxhash64(site)).alias("site"),
        split(text, "\n").alias("lines"),
    )
    return (
        split_docs.select(
            *_ROW_KEY, "doc_id", "site", posexplode("lines").alias("position", "line")
        )
        .where(has_word(col("line")))
        .withColumn("line_hash", xxhash64("line"))
        .drop("line")
    )


def _build_boilerplate_lookup(
    lines: DataFrame, least_sites: int, sketch_bits: int
) -> Lookup:
    margin = math.ceil(
        least_sites * _ERROR_MARGIN_FACTOR * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_counts = lines.groupBy("line_hash").agg(
        count("*").alias("occurrences"),
        F.min("doc_id").alias("first_doc_id"),
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
    )
    with scratch_tables(lines.sparkSession) as materialize:
        candidates = materialize(
            approx_counts.where(col("n_sites") >= least_sites - margin)
        )
        is_borderline = col("n_sites") <= least_sites + margin
        borderline_lookup = Lookup.of(
            candidates.where(is_borderline), ["line_hash"], "occurrences"
        )
        exact_counts = (
            lookup_join(lines.select("line_hash", "site"), borderline_lookup)
            .where(isnotnull("n_sites"))
            .groupBy("line_hash", "occurrences", "first_doc_id")
            .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
            .where(col("n_sites") >= least_sites)
        )
        above_margin = candidates.where(~is_borderline).withColumn(
            "is_exact", lit(False)
        )
        return Lookup.of(
            above_margin.unionByName(exact_counts), ["line_hash"], "occurrences"
        )


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` from ``text``, in time linear in the number of lines."""

    def join_remaining(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(split(text, "\n"), join_remaining)
