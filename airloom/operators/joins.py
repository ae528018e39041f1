"""Joins between a large, skewed fact table and a lookup table with unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from airloom.operators.placement import (
    MIN_TASK_ROWS,
    TASK_COLUMN,
    find_skewed_values,
    repartition_by_task,
)
from airloom.sources.scratch import materialize, materialize_with_metrics
from airloom.sources.tables import count_rows

# Maximum in-memory size of a broadcast lookup, in bytes. The session config overrides the default.
BROADCAST_SETTING = "spark.airloom.maxBroadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024

# Target number of rows per task in a salted join.
TASK_ROWS = 250_000

# Maximum Bloom filter size in 64-bit words. Each key sets a few bits in a single word.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


class Lookup:
    """A lookup table with unique keys, materialized and measured once for reuse across joins.

    Uses a broadcast join if it fits the broadcast limit, and :func:`salted_left_join` otherwise.
    Null keys never match unless ``null_safe`` is set.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], null_safe: bool = False):
        self.keys = list(keys)
        self.rows, metrics = materialize_with_metrics(
            rows, bytes=F.sum(_estimate_row_bytes(rows.schema))
        )
        self.count = metrics["rows"]
        self.is_small = (metrics["bytes"] or 0) <= _get_broadcast_limit(
            rows.sparkSession
        )
        self._null_safe = self.keys if null_safe else []

    def attach(
        self, facts: DataFrame, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Left join the lookup onto ``facts``; its columns are null for unmatched keys.

        ``key_source`` is a table with the same keys as ``facts`` that is cheaper to count.
        """
        if self.is_small:
            return join_on(
                facts, broadcast(self.rows), self.keys, "left", self._null_safe
            )
        lookup_df = self.rows.hint("merge")
        return salted_left_join(
            facts, lookup_df, self.keys, self._null_safe, key_source=key_source
        )

    def attach_in_tasks(
        self, facts: DataFrame, places: DataFrame, tasks: int
    ) -> DataFrame:
        """Left join like :meth:`attach`, without reshuffling ``facts``.

        ``facts`` must already be split into ``tasks`` partitions by :func:`repartition_by_task`.
        ``places`` maps each of its join keys to every partition (``TASK_COLUMN``) containing it.
        """
        if self.is_small:
            return self.attach(facts)
        lookup_df = self.rows.hint("merge")
        matched_df = join_on(
            places.distinct(), lookup_df, self.keys, "inner", self._null_safe
        )
        copartitioned_df = repartition_by_task(
            matched_df, col(TASK_COLUMN), tasks
        ).hint("shuffle_hash")
        return join_on(
            facts, copartitioned_df, [*self.keys, TASK_COLUMN], "left", self._null_safe
        )

    def matching(self, facts: DataFrame) -> DataFrame:
        """Inner join with ``facts``, optimized for the case where few fact rows match."""
        if self.is_small:
            return join_on(
                facts, broadcast(self.rows), self.keys, "inner", self._null_safe
            )
        candidates, _ = split_by_keys(facts, self.rows, self.keys)
        lookup_df = self.rows.withColumn("_matched", lit(True)).hint("merge")
        joined_df = salted_left_join(
            materialize(candidates), lookup_df, self.keys, self._null_safe
        )
        return joined_df.filter("_matched").drop("_matched")

    def narrowed_to(self, facts: DataFrame) -> "Lookup":
        """Filter a large lookup to the keys in ``facts``, which may make it broadcastable."""
        if self.is_small:
            return self
        matched_df = join_on(
            self.rows, facts.select(*self.keys), self.keys, "semi", self._null_safe
        )
        return Lookup(matched_df, self.keys, bool(self._null_safe))


def split_by_keys(
    facts: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches without shuffling it.

    The keys of ``other`` are broadcast as a Bloom filter of bounded size. False positives in the
    first result increase with the number of keys, so an exact join must follow.
    """
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    word_index = shiftrightunsigned("_key", 6 * _BITS_PER_KEY) % FILTER_WORDS
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_key, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))
    hashed_df = other.select(key_hash.alias("_key"))
    bloom_filter = materialize(
        hashed_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probe_df = facts.withColumn("_key", key_hash).withColumn("_word", word_index)
    joined_df = join_on(probe_df, broadcast(bloom_filter), ["_word"], "left")
    may_match = equal_null(col("_bits").bitwiseAND(mask), mask)
    candidates = joined_df.filter(may_match)
    unmatched_df = joined_df.filter(~may_match)
    return candidates.select(*facts.columns), unmatched_df.select(*facts.columns)


def split_by_lookup(facts: DataFrame, lookup: Lookup) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` exactly into matched and unmatched rows. Null keys never match.

    A large lookup is applied as a Bloom filter by :func:`split_by_keys`. A second filter holds the
    false positives of the first, and only the few rows that pass both are shuffled.
    """
    keys = lookup.keys
    if lookup.is_small:
        lookup_df = broadcast(lookup.rows)
        return join_on(facts, lookup_df, keys, "semi"), join_on(
            facts, lookup_df, keys, "anti"
        )
    candidates, unmatched_df = split_by_keys(facts, lookup.rows, keys)
    false_positives = join_on(
        candidates.select(*keys).distinct(), lookup.rows.hint("merge"), keys, "anti"
    )
    false_positive_lookup = Lookup(
        false_positives.withColumn("_unknown", lit(True)), keys, null_safe=True
    )
    ambiguous_df, matched_df = split_by_keys(
        candidates, false_positive_lookup.rows, keys
    )
    checked_df = false_positive_lookup.attach(materialize(ambiguous_df))
    return (
        matched_df.union(checked_df.filter(isnull("_unknown")).drop("_unknown")),
        unmatched_df.union(checked_df.filter("_unknown").drop("_unknown")),
    )


def salted_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
    *,
    key_source: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Left join with salting, spreading hot keys (including null) across all partitions.

    The salt is derived from the row's content and input partition ID, and each hot key's lookup row
    is replicated to all partitions. Unlike a random salt, this is deterministic across task
    retries, and unlike a row hash alone, it also spreads exact duplicates. Adaptive query execution
    is no substitute: it measures compressed bytes, and duplicates compress to almost nothing.

    The join keys must have the same types on both sides. If there are no hot keys, Spark plans the
    join itself unless ``tasks`` is given.
    """
    key_hash = xxhash64(*keys)
    keys_df = facts if key_source is None else key_source
    row_count = count_rows(keys_df)
    has_task_count = tasks is not None
    tasks = tasks or _choose_task_count(facts.sparkSession, row_count)
    hot_keys = find_skewed_values(keys_df, key_hash, row_count, tasks)
    if not hot_keys and not has_task_count:
        return join_on(facts, lookup, keys, "left", null_safe)

    is_hot = key_hash.isin(hot_keys) if hot_keys else lit(False)
    hash_partition = pmod(key_hash, tasks).cast("int")
    hashable_columns = (
        facts[i] for i, (_, dtype) in enumerate(facts.dtypes) if "map<" not in dtype
    )
    salt = pmod(pmod(F.hash(*hashable_columns), tasks) + spark_partition_id(), tasks)
    fact_partition = when(is_hot, salt).otherwise(hash_partition)
    lookup_partitions = when(is_hot, sequence(lit(0), lit(tasks - 1))).otherwise(
        array(hash_partition)
    )
    salted_lookup = repartition_by_task(lookup, explode(lookup_partitions), tasks).hint(
        "merge"
    )
    joined_df = join_on(
        repartition_by_task(facts, fact_partition, tasks),
        salted_lookup,
        [*keys, TASK_COLUMN],
        "left",
        null_safe,
    )
    return joined_df.drop(TASK_COLUMN)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join on keys with the same name on both sides, preserving the column order of ``left``.

    Keys listed in ``null_safe`` are compared with null-safe equality.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        equal_null(key, right_key) if key in null_safe else col(key) == col(right_key)
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _choose_task_count(spark: SparkSession, rows: int) -> int:
    target_tasks = max(spark.sparkContext.defaultParallelism, rows // TASK_ROWS)
    return min(target_tasks, _get_shuffle_partitions(spark), rows // MIN_TASK_ROWS + 1)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, defaulting to -1 if auto broadcast is disabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return int(
        spark.conf.get(BROADCAST_SETTING, str(-1 if is_disabled else BROADCAST_BYTES))
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate an upper bound on a row's memory footprint in a broadcast hash table."""
    row_bytes = lit(32 + 24 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            field_bytes = octet_length(field.name)
        elif field.dataType.simpleString() == "array<double>":
            field_bytes = array_size(field.name) * 8
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            field_bytes = octet_length(to_json(field.name)) * 8
        else:
            continue
        row_bytes += coalesce(field_bytes, lit(0))
    return row_bytes
