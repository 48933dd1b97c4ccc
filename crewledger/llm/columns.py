"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialise_as_parquet

MAX_BROADCAST_KEYS = 1_000_000


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference inside a lambda, which is quadratic in a document's word count.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD. Spark accepts such bytes, but Arrow does not."""
    return F.make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Equal id and text give equal keys."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    )


def min_row_key(key: Column) -> Column:
    """Return an aggregate expression that selects the ``row_key`` with the lowest id, ordering nulls last."""
    return F.min_by(key, F.struct(F.isnull(key["doc_id"]), key))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame before a join and broadcast it if it has at most ``MAX_BROADCAST_KEYS`` rows.

    Assumes narrow rows of a few numeric columns. Broadcasting avoids shuffling the other side of the join; larger
    DataFrames fall back to a shuffle join.
    """
    df = materialise_as_parquet(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match one of the distinct ``keys``, using a left semi join."""
    return lookup_join(df, broadcast_if_small(keys), keys.columns, "left_semi")
