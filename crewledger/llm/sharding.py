"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards. Adding a shard moves a proportional share of the keys
to the new shard and leaves all other keys in place.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.llm.columns import MAX_BROADCAST_KEYS, let
from crewledger.operators.skew import HotKeys, shuffle_partitions
from crewledger.sources.scratch import materialise_as_parquet

# The multiplier of the algorithm's 64-bit linear congruential generator, whose increment is 1.
_LCG_MULTIPLIER = 2862933555777941757
_JUMPS_PER_LOOP = 8


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``n_shards - 1``.

    The key seeds a series of increasing jumps, and the last target below ``n_shards`` is the result. SQL has no
    unbounded loops, so this allows one jump per shard, in nested loops that are skipped once the result is found.
    """
    if not 0 < n_shards < 1 << 31:
        raise ValueError("shards must be a positive 32-bit number.")

    def build_state(rng_state: Column, shard: Column, target: Column) -> Column:
        return F.array(rng_state, shard, target).cast("array<bigint>")

    def jump(state: Column, max_jumps: int) -> Column:
        target = state[2]
        if max_jumps <= 1:
            return let(
                _next_random(state[0]),
                lambda rng_state: build_state(
                    rng_state,
                    target,
                    F.floor(
                        (target + 1)
                        * (float(1 << 31) / (F.shiftrightunsigned(rng_state, 33) + 1))
                    ),
                ),
            )
        inner_max_jumps = -(-max_jumps // _JUMPS_PER_LOOP)
        return F.aggregate(
            F.array_repeat(F.lit(0), min(max_jumps, _JUMPS_PER_LOOP)),
            state,
            lambda acc, _: F.when(
                acc[2] < n_shards, jump(acc, inner_max_jumps)
            ).otherwise(acc),
        )

    return jump(build_state(key, F.lit(-1), F.lit(0)), n_shards)[1].cast("int")


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for any key, including null. Keys are hashed as strings, so type widening moves no rows."""
    return jump_hash(F.xxhash64(key.cast("string")), n_shards)


def assign_shards(df: DataFrame, n_shards: int, *, key: str = "doc_id") -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of ``doc_id``, so each shard has the same pseudo-random order on every cluster. No task
    holds a whole shard, even if a single key fills it: hash ranges are numbered separately, then offset by the row
    count of the preceding ranges. An id that is too frequent for one task, as null may be, is salted across
    dedicated ranges.

    Text content does not affect the assignment. Rows with the same ``doc_id`` and key, including null, get adjacent
    slots in arbitrary order. Empty input produces no rows.
    """
    range_bits = shuffle_partitions(df.sparkSession).bit_length()
    tag = F.concat(F.lit("slot "), F.col("doc_id").cast("string"))
    tagged_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(F.col(key), n_shards).alias("shard"),
        tag.alias("tag"),
    )
    hot_keys = HotKeys.of(tagged_df, ["tag"])
    ranged_df = _assign_ranges(
        tagged_df.select("row", "shard", F.xxhash64("tag").alias("order")),
        range_bits,
        hot_keys.pieces,
    )
    preceding_ranges = (
        Window.partitionBy("shard")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = ranged_df.groupBy("shard", "range").agg(
        F.zeroifnull(F.sum(F.count("*")).over(preceding_ranges)).alias("before")
    )
    if (
        n_shards
        * ((1 << range_bits) + len(hot_keys.pieces) + sum(hot_keys.pieces.values()))
        <= MAX_BROADCAST_KEYS
    ):
        offsets_df = F.broadcast(offsets_df)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order", "row.doc_id")
    )
    numbered_df = ranged_df.join(offsets_df, ["shard", "range"]).withColumn(
        "slot", F.col("before") + row_number - 1
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count grows, with their old ``shard`` and new ``grown_shard``."""
    assigned_df = df.withColumns(
        {
            "shard": shard_for_key(df[key], n_shards),
            "grown_shard": shard_for_key(df[key], new_n_shards),
        }
    )
    return assigned_df.filter("shard <> grown_shard")


def write_shards(
    df: DataFrame, n_shards: int, output_dir: str, *, key: str = "doc_id"
) -> None:
    """Write the rows and their slots as Parquet, partitioned into ``shard=<n>``. ``output_dir`` must not exist yet."""
    assign_shards(df, n_shards, key=key).write.partitionBy("shard").parquet(output_dir)


def _assign_ranges(
    df: DataFrame, range_bits: int, salt_counts: Mapping[int, int]
) -> DataFrame:
    """Add a ``range`` that increases with ``order``. Each order in ``salt_counts`` gets that many dedicated ranges."""
    order = F.col("order")
    leading_bits = F.shiftright(order, 64 - range_bits)
    if not salt_counts:
        return df.withColumn("range", leading_bits)
    hot_orders = F.lit(list(salt_counts)).cast("array<bigint>")
    n_preceding_hot_keys = F.size(
        F.filter(hot_orders, lambda hot_order: hot_order < order)
    )
    n_salts = F.map_from_arrays(hot_orders, F.lit(list(salt_counts.values())))[order]
    salt = F.zeroifnull(F.monotonically_increasing_id() % n_salts + 1)
    range_key = F.struct(
        leading_bits.alias("leading_bits"),
        n_preceding_hot_keys.alias("hot_before"),
        salt.alias("piece"),
    )
    # Duplicates differ only by row position. Materialise so that each row keeps its salt across reads and retries.
    return materialise_as_parquet(df.withColumn("range", range_key))


def _next_random(rng_state: Column) -> Column:
    """Compute ``rng_state * _LCG_MULTIPLIER + 1`` modulo 2^64 in 32-bit halves, since overflow fails in ANSI mode."""
    lower_mask = (1 << 32) - 1
    # Treating the lower half of the multiplier as signed keeps every product below 2^63.
    upper_factor = (_LCG_MULTIPLIER + (1 << 31)) >> 32
    lower_factor = _LCG_MULTIPLIER - (upper_factor << 32)
    upper = F.shiftrightunsigned(rng_state, 32)
    lower = rng_state.bitwiseAND(lower_mask)
    product = lower * lower_factor + 1
    cross_terms = (upper * lower_factor).bitwiseAND(lower_mask) + (
        lower * upper_factor
    ).bitwiseAND(lower_mask)
    return F.shiftleft(F.shiftright(product, 32) + cross_terms, 32).bitwiseOR(
        product.bitwiseAND(lower_mask)
    )
