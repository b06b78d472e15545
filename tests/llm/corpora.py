"""Small test corpora. All prose, insults and addresses are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa

from tests.helpers import as_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_LANGUAGES = {
    "en": (
        "the of and to a in is that",
        "th er on an re he ing tion ly wh st ou ble ea",
    ),
    "de": (
        "der die und den von zu das mit",
        "sch ein ung ver ge be keit heit lich pf tz ä ö ü",
    ),
    "fr": (
        "de la le et les des en un",
        "eau oi é è que eux ment ier ç ê elle aux tre ai",
    ),
}


def prose(seed: object, words: int = 120, lang: str = "en") -> str:
    """Generate sentences of about one third stop words, with the rest made of random syllables."""
    rng = random.Random(f"{seed} {lang}")
    stop_words, syllables = (vocab.split() for vocab in _LANGUAGES[lang])

    def make_word(position: int) -> str:
        is_stop_word = rng.random() < 1 / 3
        parts = (
            [rng.choice(stop_words)] if is_stop_word else rng.choices(syllables, k=3)
        )
        word = "".join(parts)
        return (
            word.title() if position % 12 == 0 else word + "." * (position % 12 == 11)
        )

    return " ".join(map(make_word, range(words)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(spark, texts, lang="en", source="site"):
    """Create documents with IDs from 0. ``lang`` and ``source`` may be functions of the ID."""

    def resolve(value_or_func, doc_id):
        return value_or_func(doc_id) if callable(value_or_func) else value_or_func

    rows = [
        (doc_id, text, resolve(lang, doc_id), resolve(source, doc_id), len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def table(spark, rows, schema: str):
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, empty_table.schema), schema
    )


def collect_in_id_order(df, *columns: str) -> list:
    """Collect rows sorted by ``doc_id``, as scalars for one column or tuples for several."""
    rows = sorted(as_tuples(df.select("doc_id", *columns)), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def with_edge_case_rows(docs_df, *extra_columns: str):
    """Add a duplicate and a null-ID copy of each row, plus columns that test name collisions."""
    df = docs_df.union(docs_df).union(
        docs_df.selectExpr("NULL AS doc_id", *docs_df.columns[1:])
    )
    return df.selectExpr(
        "*", *(f"'old' AS `{name}`" for name in (*extra_columns, "row", "a.b"))
    )


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
