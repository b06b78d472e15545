"""Corpus pipeline: quality filtering, boilerplate removal, deduplication, mixing, tokenization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, length, lit, size, when

from siltless.llm import cli, jaccard, line_dedup, mixing, pieces, quality
from siltless.llm.corpus import read_documents
from siltless.llm.expressions import has_word
from siltless.llm.queries import LANGUAGE_WEIGHTS, language_profiles, piece_model
from siltless.runtime.scratch import write_temp_table
from siltless.tables.lake import Lake

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or match no language profile."""
    evaluated = quality.evaluate_quality(docs, language_profiles(spark, sf_dir))
    return evaluated.where("kept").select(*DOCUMENT_COLUMNS)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, but keep the original of a reprinted article.

    ``n_chars`` is recomputed for modified documents, and those left without words are dropped.
    Documents that were already null or had no words pass through unchanged.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), spare_originals=True
    )
    is_modified = col("n_removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    remaining = cleaned.where(~is_modified | has_word(col("text")))
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words or a null id never match and are kept.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), 5, 0.8)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, without replacement, the largest corpus that meets the language weights.

    The language is predicted from the text, so ``lang`` may be null. Documents without words are
    dropped.
    """
    classified = mixing.DomainClassifier.fit(docs, "lang").classify(
        docs.select(*DOCUMENT_COLUMNS)
    )
    mixture = mixing.mix_to_targets(classified, LANGUAGE_WEIGHTS, most_rate=1.0)
    return mixture.documents().select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into EOS-terminated ``ids`` and flag whether it round-trips exactly.

    Null text is encoded as an empty string.
    """
    return pieces.encode(docs, piece_model(), decode_again=True).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == ifnull("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_temp_table(stage(spark, docs, sf_dir))
    return docs


def publish(lake: Lake, sf_dir: str) -> DataFrame:
    """Run all stages and publish each result to ``lake`` as a table named after the stage.

    Stages that are already published are skipped, so an interrupted run resumes after its last
    completed stage, even in a new session. Use a separate lake for each corpus.
    """
    docs = read_documents(lake.spark, sf_dir)
    for name, stage in STAGES:
        if not lake.attach(name):
            lake.publish(name, stage(lake.spark, docs, sf_dir))
        docs = lake.table(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Publish any stages missing from the lake and print the document count for each stage."""
    parser = cli.build_session_parser("corpus_pipeline.py", main.__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--lake", required=True, help="folder for the tables of the stages"
    )
    parser.add_argument(
        "--schema", default="corpus", help="SQL schema to publish under"
    )
    args = parser.parse_args(argv)
    lake = Lake(cli.session_from_args(args), args.lake, args.schema)
    publish(lake, args.data_dir)
    for name, _ in STAGES:
        print(f"{lake.qualified(name)}: {lake.table(name).count()} documents")


if __name__ == "__main__":
    main()
