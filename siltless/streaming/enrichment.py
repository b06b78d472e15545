"""As-of join of the transaction update stream with the company change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from siltless.functions.times import time_literal
from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.sequences import Sequences
from siltless.plans.companies.dimension import CREATE, DELETE
from siltless.plans.transactions import quality, rules
from siltless.runtime.scratch import checkpoint
from siltless.schemas import (
    DOUBLE,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
    concat_schemas,
)
from siltless.streaming.runner import StreamJob
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable
from siltless.tables.versioned import VersionedTable

_EVENT_SCHEMA = columns(
    record_id=LONG,
    id=TEXT,
    company_id=TEXT,
    amount=DOUBLE,
    status=TEXT,
    event_time=TIMESTAMP_NTZ,
)
_ENRICHMENT_FIELDS = columns(
    change_id=LONG, is_listed=BOOLEAN, master_name=TEXT, sector=TEXT, territory=TEXT
)
_STATES_SCHEMA = concat_schemas(
    columns(company_id=TEXT, event_time=TIMESTAMP_NTZ),
    _ENRICHMENT_FIELDS,
    columns(batch=LONG),
)
ENRICHED_SCHEMA = concat_schemas(_EVENT_SCHEMA, _ENRICHMENT_FIELDS)


def union_streams(updates: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the two streams so that they share one checkpoint and one writer."""
    streams = [
        stream.select(struct("*").alias(name))
        for name, stream in (("update", updates), ("change", changes))
    ]
    return streams[0].unionByName(streams[1], allowMissingColumns=True)


class EnrichmentStream(StreamJob):
    """Enriches each update from ``union_streams`` with merchant master data as of its event time.

    Changes may arrive arbitrarily late, so there is no watermark. The change matched to an update
    can only be superseded by one with a higher id, so every revision is an idempotent upsert.
    """

    name = "transactions_enriched"

    def __init__(self, lake: Lake, export: DataFrame, companies: DataFrame) -> None:
        super().__init__(lake)
        self._merchants = rules.build_merchant_lookup(rules.cast_columns(export))
        initial_changes = companies.select(
            "company_id",
            struct("*").alias("after_row"),
            lit(CREATE).alias("op"),
            lit(None).cast(LONG).alias("change_id"),
            lit(None).cast(TIMESTAMP_NTZ).alias("changed_at"),
        )
        self._listed = _to_company_states(initial_changes)
        self.states = PartitionedTable(
            lake, "company_states", _STATES_SCHEMA, ["batch"]
        )
        # Including event_time in the key enables file skipping when filtering for recent rows.
        keys = ["event_time", "record_id"]
        version_cols = ["change_id"]
        self.table = VersionedTable(
            lake, self.name, ENRICHED_SCHEMA, keys, version_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        batch_df = checkpoint(batch_df)
        updates = batch_df.where(isnotnull("update")).select("update.*")
        changes = _to_company_states(
            batch_df.where(isnotnull("change")).select("change.*")
        )
        self.states.overwrite_partition((batch_id,), changes)
        cleaned = rules.clean(rules.cast_columns(updates), self._merchants)
        new_events = cleaned.withColumn(
            "event_time", coalesce("updated_at", "received_at")
        )
        events = checkpoint(
            new_events.select(*_EVENT_SCHEMA.names).union(self._concerned_by(changes))
        )

        companies = Lookup.of(events.groupBy("company_id").count(), ["company_id"])
        history = self._listed.unionByName(self.states.read().drop("batch"))
        history = lookup_join(history, companies).where(isnotnull("count"))
        self.table.upsert(_enrich_as_of(events, history))
        return dict(
            quality.get_rejected_rows(updates).groupBy("reason").count().collect()
        )

    def read(self) -> DataFrame:
        return self.table.published()

    def _concerned_by(self, changes: DataFrame) -> DataFrame:
        """Return the stored events at or after their company's earliest change in ``changes``."""
        first_changes = changes.groupBy("company_id").agg(
            F.min("event_time").alias("since")
        )
        first_changes = Lookup.of(first_changes, ["company_id"])
        stored = self.table.read().select(*_EVENT_SCHEMA.names)
        min_change_time = first_changes.rows.agg(F.min("since")).first()[0]
        if min_change_time is None:
            return stored.limit(0)
        recent = stored.where(col("event_time") >= time_literal(min_change_time))
        return (
            lookup_join(recent, first_changes)
            .where("event_time >= since")
            .drop("since")
        )


def _to_company_states(changes: DataFrame) -> DataFrame:
    """Convert each CDC event to the company state effective from its ``event_time``."""
    is_listed = col("op") != DELETE
    attributes = (
        when(is_listed, col("after_row")[field])
        for field in ("name", "sector", "territory")
    )
    states = changes.select(
        "company_id", "changed_at", "change_id", is_listed, *attributes
    )
    return states.toDF("company_id", "event_time", *_ENRICHMENT_FIELDS.names)


def _enrich_as_of(events: DataFrame, states: DataFrame) -> DataFrame:
    """As-of join events to states. States have a null record id, so they sort first on ties."""
    state_structs = states.select(
        "company_id", "event_time", struct(*_ENRICHMENT_FIELDS.names).alias("tag")
    )
    combined = checkpoint(events.unionByName(state_structs, allowMissingColumns=True))
    sequences = Sequences.of(combined, ["company_id"], ["event_time", "record_id"])
    enriched = sequences.running_max("in_force", "tag").rows.where(
        isnotnull("record_id")
    )
    return enriched.select(*_EVENT_SCHEMA.names, "in_force.*").fillna(
        {"is_listed": False}
    )
