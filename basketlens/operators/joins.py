"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from basketlens.frames import unique_column_name


def splittable_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` so that Spark can split skewed partitions.

    Adaptive query execution (AQE) splits an oversized join partition across tasks, but only when
    both inputs come directly from the join's own shuffle and no later step relies on its
    partitioning. A lookup that was just grouped by the join key breaks the first condition, and a
    downstream aggregation by that key breaks the second; either way a hot key would go to one
    task. Adding a hash of the keys to the join condition matches the same rows and gives the join
    a partitioning distinct from both.

    There is no broadcast hint: Spark broadcasts ``lookup`` only if it is small enough.
    """
    # Align the key types, because equal numbers of different widths hash differently.
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    hash_column = unique_column_name(rows, "key_hash")
    return (
        rows.withColumn(hash_column, F.hash(*keys))
        .join(
            lookup.withColumn(hash_column, F.hash(*cast_keys)),
            [*keys, hash_column],
            how,
        )
        .drop(hash_column)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, ways: int, tasks: int | None = None
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, spreading each key across ``ways`` salt buckets.

    This works without AQE, which is unavailable in stateful streaming. The salt is a hash of the
    row, so it is deterministic across retries, and ``lookup`` is replicated for every bucket.

    The replicated lookup is never broadcast: Spark would estimate its size from a single copy.
    ``tasks`` sets the number of join partitions; if omitted, Spark chooses it.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), lit(ways)).cast("int")
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(ways - 1))))
    if tasks:
        salted, replicated = (
            df.repartition(tasks, *keys, "_salt") for df in (salted, replicated)
        )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop("_salt")


def flag_members(rows: DataFrame, members: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true where the row's key is in ``members`` and false otherwise.

    The columns of ``members`` form the join key. Null keys never match, and duplicate members do
    not duplicate rows.
    """
    member_flags = members.dropna().distinct().withColumn(flag_column, lit(True))
    flagged = splittable_join(rows, member_flags, *members.columns)
    return flagged.select(
        *rows.columns, col(flag_column).isNotNull().alias(flag_column)
    )
