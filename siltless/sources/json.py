"""Read landed JSON feed responses and parse them strictly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    equal_null,
    from_json,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from siltless.sources.inputs import FILE_STREAM_OPTIONS

# Spark's variant parser limit on number length and nesting depth; its string limit is far higher.
_MIN_PARSER_LIMIT = 1000
_UNLIMITED_PARSER_OPTIONS = {
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}

# The field name length limit is not configurable, so valid names that approach it are replaced.
_LONG_KEY_PATTERN = (
    r'(?<!\\)"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){10000,}+"(?=\s*+:)'
)


def scan_json_snapshots(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read responses landed as ``feed_id=<n>/<snapshot id>.json``, one row per file, unparsed.

    The result follows ``STATION_SNAPSHOTS_SCHEMA``; ``fetched_at`` is the file modification time.
    The snapshot id is needed to deduplicate readings, so any other file name fails the read.
    """
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    )
    files = reader.schema("value string, feed_id bigint").text(
        path, wholetext=True, pathGlobFilter="*.json"
    )
    snapshot_id = regexp_extract("_metadata.file_name", r"\A(\d+)\.json\z", 1).try_cast(
        "bigint"
    )
    name_error = raise_error(
        concat("_metadata.file_path", lit(" is not <snapshot id>.json"))
    )
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return files.select(
        coalesce(snapshot_id, name_error).alias("snapshot_id"),
        "feed_id",
        convert_timezone(None, lit("UTC"), modified_at).alias("fetched_at"),
        col("value").alias("payload"),
    )


def extract_json(
    df: DataFrame,
    column: str,
    fields: Mapping[str, tuple[str, str]],
    fallback_schema: str,
) -> DataFrame:
    """Replace a JSON column with ``fields`` (name to path and type) and an ``is_readable`` flag.

    The text must be exactly one JSON object; otherwise it is unreadable and all fields are null.
    Spark's parser ignores content after the first value. To detect trailing content, the text is
    wrapped in an array whose second element must be a sentinel holding the hash of the text.

    Text that fails to parse is retried without the parser's size limits. The retry reads only the
    fields in ``fallback_schema``, and they must match the types declared there.
    """
    text = col(column)
    checksum = col("_seal").cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":'), checksum, lit("}]"))
    fallback = when(
        octet_length(text) > _MIN_PARSER_LIMIT,
        _parse_partial_schema(wrapped, fallback_schema),
    )
    parsed = coalesce(try_parse_json(wrapped), fallback)
    checksum_matches = equal_null(
        try_variant_get(column, "$[1]._seal", "bigint"), "_seal"
    )
    extracted = {
        name: when(
            col("is_readable"), try_variant_get(column, f"$[0].{path}", data_type)
        )
        for name, (path, data_type) in fields.items()
    }
    return (
        df.withColumn("_seal", xxhash64(text))
        .withColumn(column, when(text.rlike(r"\A\s*+\{"), parsed))
        .withColumn("is_readable", checksum_matches)
        .withColumns(extracted)
        .drop(column, "_seal")
    )


def _parse_partial_schema(wrapped: Column, partial_schema: str) -> Column:
    document = concat(
        lit('{"all":'), regexp_replace(wrapped, _LONG_KEY_PATTERN, '"_"'), lit("}")
    )
    schema = f"`all` array<struct<{partial_schema}, _seal bigint>>, _fault string"
    parsed = from_json(document, schema, _UNLIMITED_PARSER_OPTIONS)
    return when(parsed["_fault"].isNull(), to_variant_object(parsed["all"]))
