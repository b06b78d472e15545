"""Size thresholds at which operators switch strategy or fail. They never cause dropped rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold that can be overridden in the Spark configuration."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table, in measured, uncompressed bytes.
BROADCAST_BYTES = Limit("spark.siltless.broadcastBytes", 32 * 1024 * 1024)

# Skew threshold: keys with at most this many rows are not worth splitting across tasks.
HOT_KEY_ROWS = Limit("spark.siltless.hotKeyRows", 100_000)

# Maximum rows for writing a partition as a single file. Larger ones are split across tasks.
FILE_ROWS = Limit("spark.siltless.fileRows", 4_000_000)

# Target file size for compaction.
FILE_BYTES = Limit("spark.siltless.fileBytes", 128 * 1024 * 1024)

# Maximum number of partitions, dates or column names a step may collect to the driver for planning.
MAX_COLLECT_ROWS = Limit("spark.siltless.listedItems", 100_000)


def collect_bounded(df: DataFrame) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``MAX_COLLECT_ROWS``."""
    max_rows = MAX_COLLECT_ROWS.get(df.sparkSession)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Over {max_rows} values of {df.columns[0]}: raise {MAX_COLLECT_ROWS.setting}"
        )
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
