"""Distributed Jaccard self-join with no false negatives and no all-pairs join of exact duplicates.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Count signatures and prune documents left with no shared signature, since they cannot match.
3. Index each remaining document in exactly one R-tree: one of the bounded-size blocks for its most
   frequent signature. Self-join each block.
4. Use each document to probe every other block that contains one of its signatures.

When computing components, step 3 also probes all blocks of a signature with a pivot, the most
representative document with that signature. This connects a large near-duplicate cluster in linear
time, and step 4 skips blocks that are already connected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from siltless.llm.batches import map_slices
from siltless.llm.expressions import nested_literal, has_word, let, text_or_empty
from siltless.llm.jaccard import rtree
from siltless.llm.jaccard.signatures import LEVELS, SKETCH_SCHEMA, SignatureGenerator
from siltless.operators.graphs import connected_components
from siltless.operators.joins import (
    Lookup,
    broadcast_if_small,
    lookup_join,
    salted_join,
)
from siltless.operators.ranking import dedup_keep_last
from siltless.runtime import limits
from siltless.runtime.scratch import Materializer, checkpoint, scratch_tables

# When sizing blocks, a shingle set counts as one row per this many shingles (16 KiB).
_SHINGLES_PER_ROW = 2048


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Two documents match when the Jaccard similarity of their shingle sets is at least ``threshold``,
    and matches are followed transitively to form connected components. No match is missed; shingles
    are compared by 64-bit hash. ``block_rows`` controls task size and does not affect the result.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. A text that is null or has no words has no shingles and matches nothing. Rows with the
    same integer id are treated as one document, which can match through any of their texts. Rows
    with a null id get a null component.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        index = _BlockAssignment(
            materialize, docs, text, doc_id, shingle_words, threshold, block_rows
        )
        edges = index.spanning_edges().union(index.copies.select("id", "original"))
        components = Lookup.measured(
            connected_components(edges).toDF("id", "component_id"), ["id"]
        )
        labelled = lookup_join(index.sketches.select("id", "n_shingles"), components)
        result = labelled.select("id", "n_shingles", coalesce("component_id", "id"))
        return checkpoint(result.toDF(doc_id, "n_shingles", "component_id"))


@dataclass(frozen=True)
class SimilarPairs:
    """Result of a similarity self-join.

    ``links`` (``a``, ``b``, ``jaccard``) holds matches between distinct shingle sets, and
    ``copies`` holds the exact duplicates of each set.
    """

    links: DataFrame
    copies: DataFrame

    def link_counts(self) -> DataFrame:
        """Return the degree (``n_links``) of each ``id`` that has at least one link."""
        endpoints = self.links.select(explode(array("a", "b")).alias("id"))
        return endpoints.groupBy("id").agg(count("*").alias("n_links"))


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
    text: str = "text",
    doc_id: str = "doc_id",
) -> SimilarPairs:
    """Return all matching pairs, with the same rules and edge cases as ``similarity_components``.

    A document with the same shingle set as one with a smaller id appears once, in ``copies``
    (``id``, ``original``), and implicitly shares the original's links. Near duplicates can all
    match each other, so the number of links grows quadratically with cluster size, unlike the
    output of ``similarity_components``.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        index = _BlockAssignment(
            materialize, docs, text, doc_id, shingle_words, threshold, block_rows
        )
        links = (
            index.all_links().groupBy("a", "b").agg(F.max("jaccard").alias("jaccard"))
        )
        return SimilarPairs(
            checkpoint(links), checkpoint(index.copies.select("id", "original"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, keep the one whose text sorts last. Rows with a null id are
    always kept.
    """
    components = similarity_components(
        docs, shingle_words, threshold, text=text, doc_id=doc_id
    )
    id_counts = (
        components.dropna().groupBy(col(doc_id).alias("id"), "component_id").count()
    )
    is_root = col("id") == col("component_id")
    duplicates = id_counts.where(~is_root | (col("count") > 1)).select(
        "id", is_root.alias("stays")
    )
    keep_flags = Lookup.of(duplicates, ["id"])
    packed = docs.select(struct("*").alias("row"), col(doc_id).cast("long").alias("id"))
    flagged = lookup_join(packed, keep_flags)
    deduped = flagged.where(isnull("stays"))
    if not keep_flags.rows.where("stays").isEmpty():
        deduped = deduped.union(
            dedup_keep_last(flagged.where("stays"), ["id"], [col("row")[text]])
        )
    return deduped.select("row.*")


class _BlockAssignment:
    """Blocking index that assigns each candidate document to exactly one block."""

    def __init__(
        self,
        materialize: Materializer,
        docs: DataFrame,
        text: str,
        doc_id: str,
        shingle_words: int,
        threshold: float,
        block_rows: int,
    ) -> None:
        self._store = materialize
        self._block_rows = block_rows
        self._signer = generator = SignatureGenerator(
            shingle_words, Fraction(threshold).limit_denominator()
        )
        texts = docs.select(col(doc_id).cast("long"), text_or_empty(text)).toDF(
            "id", "text"
        )
        sketch = map_slices(col("text"), SKETCH_SCHEMA, lambda: generator.sketch)
        self.sketches = materialize(texts.select("id", inline(array(sketch))))
        valid_sketches = self.sketches.where(isnotnull("id") & (col("n_shingles") > 0))
        self.copies = materialize(self._find_copies(valid_sketches))
        originals = valid_sketches.join(
            broadcast_if_small(self.copies), ["id", "fingerprint"], "anti"
        )
        self._placed = materialize(
            self._place(materialize(self._keep_rare_signatures(originals)))
        )
        # Shingle sets are larger than their source text, so build them only for candidates.
        candidate_ids = broadcast_if_small(self._placed.select("id"))
        candidates = (
            texts.where(has_word(col("text")))
            .join(candidate_ids, "id", "semi")
            .distinct()
        )
        shingles = map_slices(col("text"), "binary", lambda: generator.pack)
        self._sets = materialize(candidates.select("id", shingles.alias("shingles")))

    def spanning_edges(self) -> DataFrame:
        """Return edges (``a``, ``b``) with the same connectivity as all links between originals."""
        pivots = self._placed.select("block", col("pivot").alias("id")).distinct()
        rows = _home_block_rows(self._placed, indexed=True).union(
            _home_block_rows(pivots, indexed=False)
        )
        local_edges = self._store(self._search(rows, rtree.connect, "a long, b long"))
        labelled = self._placed.join(local_edges.toDF("id", "label"), "id")
        block_window = Window.partitionBy("block")
        is_connected = F.min("label").over(block_window) == F.max("label").over(
            block_window
        )
        owner = when(is_connected, xxhash64("label")).otherwise(col("block"))
        cross_block_rows = self._visits(
            self._store(labelled.withColumn("owner", owner))
        )
        return local_edges.union(
            self._search(cross_block_rows, rtree.connect, "a long, b long")
        )

    def all_links(self) -> DataFrame:
        singletons = self._placed.withColumns(
            {"label": col("id"), "owner": col("block")}
        )
        schema = "a long, b long, jaccard double"
        local_links = self._search(
            _home_block_rows(self._placed, indexed=True), rtree.list_links, schema
        )
        return local_links.union(
            self._search(self._visits(singletons), rtree.list_links, schema)
        )

    def _lookup(self, df: DataFrame, join_key: str, weight_col: str) -> Lookup:
        return Lookup.measured(self._store(df), [join_key], weight_col)

    def _find_copies(self, sketches: DataFrame) -> DataFrame:
        fingerprints = sketches.select("id", "fingerprint")
        groups = fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("original"), count("*").alias("holders")
        )
        duplicates = self._lookup(groups.where("holders > 1"), "fingerprint", "holders")
        return (
            lookup_join(fingerprints, duplicates)
            .where("id > original")
            .drop("holders")
            .distinct()
        )

    def _keep_rare_signatures(self, originals: DataFrame) -> DataFrame:
        """Prune each document's most frequent signatures; keep documents with a shared one left.

        Signatures are ranked only by the order of magnitude of their frequency, so that near
        duplicates prune the same signatures and get the same blocking key (``home``).
        """
        postings = originals.select("id", explode("signatures").alias("signature"))
        counts = postings.groupBy("signature").agg(count("*").alias("holders"))
        shared_signatures = self._lookup(
            counts.where("holders > 1"), "signature", "holders"
        )
        entry = struct(
            pmod("signature", lit(LEVELS)).cast("int").alias("level"),
            floor(log2("holders") / 2).alias("magnitude"),
            "signature",
        )
        prune_counts = nested_literal(
            [self._signer.spare(level) for level in range(LEVELS - 1)], "array<int>"
        )

        def prune_frequent(ranked: Column) -> Column:
            def should_keep(item: Column, i: Column) -> Column:
                return (
                    get(ranked, i + prune_counts[item["level"]])["level"]
                    == item["level"]
                )

            return F.filter(ranked, should_keep)

        doc_signatures = (
            salted_join(postings, shared_signatures)
            .where(isnotnull("holders"))
            .groupBy("id")
            .agg(
                let(sort_array(collect_set(entry)), prune_frequent).alias("kept"),
                F.sum("holders").alias("typicality"),
            )
        )
        most_frequent = array_max(
            transform("kept", lambda item: item.dropFields("level"))
        )
        max_shingles = F.pow(lit(2), array_max("kept.level"))
        return doc_signatures.where(size("kept") > 0).select(
            "id",
            "typicality",
            col("kept.signature").alias("signatures"),
            most_frequent["signature"].alias("home"),
            ceil(max_shingles / _SHINGLES_PER_ROW).alias("bulk"),
        )

    def _place(self, candidates: DataFrame) -> DataFrame:
        """Add each document's ``block``, that block's ``load``, and its blocking key's ``pivot``.

        The blocks of a blocking key (``home``) are assigned round-robin to salt buckets (``lane``),
        ``block_rows`` at a time. The salt is used in joins on signature: it is 0 for a typical key
        and spreads a skewed key across all tasks.
        """
        postings = candidates.select("*", explode("signatures").alias("signature"))
        key_stats = postings.groupBy("signature").agg(
            F.sum(when(col("signature") == col("home"), col("bulk"))).alias(
                "residents"
            ),
            min_by("id", struct(-col("typicality"), "id")).alias("pivot"),
        )
        key_stats = key_stats.where("residents > 0").withColumnRenamed(
            "signature", "home"
        )
        n_blocks = ceil(col("residents") / self._block_rows)
        block_index = pmod(xxhash64("id"), n_blocks)
        n_salts = limits.get_shuffle_partitions(candidates.sparkSession)
        return lookup_join(
            candidates, self._lookup(key_stats, "home", "residents")
        ).select(
            "id",
            "signatures",
            "bulk",
            "pivot",
            xxhash64("home", block_index).alias("block"),
            (floor(block_index / self._block_rows) % n_salts).alias("lane"),
            (col("residents") / n_blocks).alias("load"),
        )

    def _visits(self, labelled: DataFrame) -> DataFrame:
        """Build the input rows for cross-block searches, replicating hot blocks across shards."""
        probes = self._store(self._visitors(labelled))
        probe_loads = probes.groupBy("block").agg(F.sum("bulk").alias("queue"))
        probe_loads = self._lookup(probe_loads, "block", "queue")
        n_shards = ceil(col("queue") / self._block_rows)
        build_side = lookup_join(labelled, probe_loads).where(isnotnull("queue"))
        build_side = build_side.withColumn("shard", _explode_range(n_shards - 1))
        probe_side = lookup_join(probes, probe_loads).withColumn(
            "shard", pmod(F.hash("id"), n_shards)
        )
        return _with_role(build_side, indexed=True, asking=False).union(
            _with_role(probe_side, indexed=False, asking=True)
        )

    def _visitors(self, labelled: DataFrame) -> DataFrame:
        """Route each document once to every higher-load block that contains one of its signatures.

        Blocks with the same ``owner`` are known to be connected. Joining on the distinct owners of
        a signature first avoids pairing those blocks, and avoids repeating the members of a large
        cluster for each small outside block that shares a signature with them. Both joins are
        salted: blocks keep their ``lane``, and the other side is replicated to each salt in use.
        """
        postings = self._store(
            labelled.select("*", explode("signatures").alias("signature"))
            .groupBy("signature", "lane", "owner", "load", "block")
            .agg(collect_list(struct("id", "label", "bulk")).alias("holders"))
        )
        sort_key = struct("load", "block")
        target_blocks = postings.select(
            "signature",
            "lane",
            col("owner").alias("host_owner"),
            sort_key.alias("host"),
        )
        return (
            postings.join(
                _shared_signature_owners(target_blocks), ["signature", "lane"]
            )
            .where((col("owner") != col("host_owner")) & (sort_key < col("heaviest")))
            .withColumn("lane", _explode_range(col("owner_last_lane")))
            .join(target_blocks, ["signature", "host_owner", "lane"])
            .where(sort_key < col("host"))
            .groupBy("host", "block")
            .agg(array_distinct(flatten(collect_list("holders"))).alias("holders"))
            .select("host.block", inline("holders"))
        )

    def _search(
        self,
        df: DataFrame,
        search_fn: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self._signer.threshold
        blocks = df.join(self._sets, "id").groupBy("block", "shard")
        return blocks.applyInArrow(lambda block: search_fn(block, threshold), schema)


def _shared_signature_owners(target_blocks: DataFrame) -> DataFrame:
    """Return the owners of each multi-owner signature, replicated to all of its salt buckets."""
    owners = target_blocks.groupBy("signature", "host_owner").agg(
        F.max("host").alias("heaviest"), F.max("lane").alias("owner_last_lane")
    )
    signature_window = Window.partitionBy("signature")
    return (
        owners.withColumn("owners", count("*").over(signature_window))
        .withColumn("last_lane", F.max("owner_last_lane").over(signature_window))
        .where("owners > 1")
        .select(*owners.columns, _explode_range(col("last_lane")).alias("lane"))
    )


def _explode_range(last: Column) -> Column:
    return explode(sequence(lit(0), last))


def _home_block_rows(df: DataFrame, indexed: bool) -> DataFrame:
    singletons = df.withColumns({"shard": lit(0), "label": col("id")})
    return _with_role(singletons, indexed, asking=True)


def _with_role(df: DataFrame, indexed: bool, asking: bool) -> DataFrame:
    role_cols = [lit(indexed).alias("indexed"), lit(asking).alias("asking")]
    return df.select("block", "shard", "id", "label", *role_cols)
