"""Helpers for building and checking small test corpora. All text is synthetic."""

import random

import duckdb

from tests.support import assert_same_table, table

_FUNCTION_WORDS = "the of and to in is that it for was on as with by at".split()
_SYLLABLES = "ba ken lo mir tas vu dre pol sin gar fe nu".split()


def generate_prose(seed, num_words=120):
    """Generate sentences that mix random pseudo-words with English function words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    sentence_lengths = [12] * (num_words // 12) + [num_words % 12] * bool(
        num_words % 12
    )
    return " ".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in sentence_lengths
    )


def document_table(spark, texts):
    return table(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df, *names):
    """Add constant string columns with the given names to test for column name collisions."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def column(df, name):
    """Collect the values of a column, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda r: r[0])
    ]


def connect_corpus_database(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result, connection, query):
    expected = connection.sql(query).to_arrow_table()
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)
