"""Order-dependent operators that stay parallel when one key holds most rows.

DataFrames are unordered, so every operator here takes an explicit order. None of them
puts all rows of the table, or of one hot key, into a single window: global positions
come from range partitioning plus a tiny table of per-partition offsets, and per-key
scans are split into fixed-size blocks of the order column whose carries are combined
through a small per-block summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


def _cols(cols) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


# Parquet input expands roughly this much once decoded into rows.
DECODED_EXPANSION = 4


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a DataFrame reads (0 when it reads none, e.g. a checkpoint)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def default_partitions(df: DataFrame) -> int:
    """Partitions for an explicit repartition: the configured shuffle partitions, or more
    when the decoded input would exceed ~128 MB per partition."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = input_bytes(df) * DECODED_EXPANSION
    except Exception:  # listing is best effort; fall back to the configured count
        return base
    return max(base, size // TARGET_PARTITION_BYTES + 1)


def auto_block_size(df: DataFrame, order_col: str, minimum: int = 1024) -> int:
    """Block width (in units of ``order_col``) giving about sqrt(N) rows per block.

    Blocked scans run one window per block and one window over the per-block summary;
    with sqrt(N) rows per block both stay near sqrt(N) rows (a million at 10**12 rows).
    Computed from one aggregate (count, min, max), which parquet statistics make cheap.
    """
    n, lo, hi = df.agg(F.count(F.lit(1)), F.min(order_col), F.max(order_col)).first()
    if not n or lo is None:
        return minimum
    width = (hi - lo + 1) / max(1.0, n ** 0.5)
    return max(minimum, int(width))


def with_index(df: DataFrame, order: Sequence, keys: Sequence = (), name: str = "position",
               num_partitions: int | None = None) -> DataFrame:
    """Zero-based position of each row in ``order`` (within ``keys`` when given).

    With keys this is ``row_number() - 1`` per key. Without keys the table is range
    partitioned on the order, sorted within partitions, numbered locally with
    ``monotonically_increasing_id`` (partition id in the high bits) and shifted by the
    running total of the partition sizes -- a table with one row per partition, so its
    broadcast is bounded by the partition count, not the data.
    """
    order = _cols(order)
    if keys:
        w = Window.partitionBy(*_cols(keys)).orderBy(*order)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
    n = num_partitions or default_partitions(df)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_tk_mid", F.monotonically_increasing_id()))
    # The numbering is read twice (sizes, then rows); a reliable checkpoint makes both
    # reads see the same partitioning even if tasks are retried on other executors.
    ranged = reliable_checkpoint(ranged)
    pid = F.shiftright(F.col("_tk_mid"), 33)
    sizes = ranged.groupBy(pid.alias("_tk_pid")).count()
    offsets = sizes.withColumn(
        "_tk_off",
        F.coalesce(F.sum("count").over(Window.orderBy("_tk_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).drop("count")
    return (ranged.join(F.broadcast(offsets), pid == F.col("_tk_pid"))
            .withColumn(name, F.col("_tk_off") + F.col("_tk_mid").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("_tk_mid", "_tk_pid", "_tk_off"))


def top_n_per_group(df: DataFrame, keys: Sequence, order: Sequence, n: int, rank_name: str = "rank",
                    salt_buckets: int = 32, salt_on: Column | None = None) -> DataFrame:
    """The first ``n`` rows per key in ``order``, ranked 1..n (``order`` must be total).

    Two stages keep a hot key parallel: rows are first cut to ``n`` per (key, salt)
    where the salt is a hash of the row, then the at most ``n * salt_buckets`` survivors
    per key are ranked for good.
    """
    keys, order = _cols(keys), _cols(order)
    salt_src = salt_on if salt_on is not None else F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in df.columns])
    salted = df.withColumn("_tk_salt", F.pmod(salt_src, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "_tk_salt").orderBy(*order)
    pre = salted.withColumn("_tk_r", F.row_number().over(w1)).filter(F.col("_tk_r") <= n).drop("_tk_r", "_tk_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= n)


def first_n(df: DataFrame, keys: Sequence, order: Sequence, n: int = 1, rank_name: str = "rank") -> DataFrame:
    """Pass the first ``n`` events per key in order and veto the rest."""
    return top_n_per_group(df, keys, order, n, rank_name)


def last_before(df: DataFrame, keys: Sequence, order_col: str, value: Column, name: str,
                block_size: int | None = None) -> DataFrame:
    """For each row, the last non-null ``value`` among rows of its key with a smaller order.

    An as-of lookup split into blocks of ``order_col`` (an integral column): a window
    within each (key, block), plus the carry from earlier blocks taken from a per-block
    summary. A hot key therefore spreads over as many tasks as it has blocks.
    """
    keys = _cols(keys)
    block_size = block_size or auto_block_size(df, order_col)
    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    d = df.withColumn("_tk_v", value).withColumn("_tk_blk", blk)
    in_block = Window.partitionBy(*keys, "_tk_blk").orderBy(order_col)
    # Both the per-row value and the block's last value come from windows over the same
    # shuffle, so the summary does not scan or shuffle the input a second time.
    d = d.withColumns({
        "_tk_in": F.last("_tk_v", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
        "_tk_blast": F.last("_tk_v", ignorenulls=True).over(
            in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_tk_rn": F.row_number().over(in_block),
    })
    summary = d.filter(F.col("_tk_rn") == 1).select(*keys, "_tk_blk", F.col("_tk_blast").alias("_tk_last"))
    d = d.drop("_tk_blast", "_tk_rn")
    carry_w = Window.partitionBy(*keys).orderBy("_tk_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_tk_carry", F.last("_tk_last", ignorenulls=True).over(carry_w)).drop("_tk_last")
    return (d.join(summary, keys + ["_tk_blk"], "left")
            .withColumn(name, F.coalesce("_tk_in", "_tk_carry"))
            .drop("_tk_v", "_tk_blk", "_tk_in", "_tk_carry"))


def large_key(df: DataFrame, key: str) -> Column:
    """Whether a row's ``key`` may hold over a tenth of the rows of an average task.

    No such key is missed; a few smaller ones may be included, and so are rows without a key. Each
    task keeps a bounded list of candidates, and only these lists are sent.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, max(1e-4, 1 / (10 * tasks)))
    found = df.select(key).filter(F.col(key).isNotNull()).freqItems([key], share).first()[0]
    return F.col(key).isNull() | F.col(key).isin(list(found or []))


def adjacent_pairs(df: DataFrame, keys: Sequence, order_col: str, value: Column, name: str,
                   block_size: int | None = None, split: Column | None = None) -> DataFrame:
    """Each row with ``value`` of its successor in ``order_col`` within ``keys``; the last row
    of a key gets null. Blocked like ``last_before`` so one large key stays parallel.

    With many small keys nearly every row is a block of its own, and the summary of the blocks is as
    large as the table. ``split`` (see ``large_key``) then tells which keys to divide into blocks;
    the rows of any other key stay in one block and out of the summary.
    """
    keys = _cols(keys)
    block_size = block_size or auto_block_size(df, order_col)
    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    if split is not None:
        blk = F.when(split | blk.isNull(), blk).otherwise(F.lit(0).cast("long"))
    d = df.withColumn("_tk_blk", blk)
    inner = Window.partitionBy(*keys, "_tk_blk").orderBy(order_col)
    blocks = d if split is None else d.filter(split)
    summary = blocks.groupBy(*keys, "_tk_blk").agg(F.min_by(value, F.col(order_col)).alias("_tk_first"))
    summary = summary.withColumn(
        "_tk_carry", F.lead("_tk_first").over(Window.partitionBy(*keys).orderBy("_tk_blk"))).drop("_tk_first")
    # A successor's value may be null, so whether there is one in the block is told apart.
    d = d.withColumns({"_tk_in": F.lead(value).over(inner), "_tk_more": F.lead(F.lit(True)).over(inner)})
    return (d.join(summary, keys + ["_tk_blk"], "left")
            .withColumn(name, F.when(F.col("_tk_more"), F.col("_tk_in")).otherwise(F.col("_tk_carry")))
            .drop("_tk_blk", "_tk_in", "_tk_more", "_tk_carry"))


def later_min(df: DataFrame, order_col: str, value: str, name: str, block_size: int | None = None) -> DataFrame:
    """For each row, the minimum of ``value`` over all rows with a larger ``order_col``.

    A global suffix minimum computed per block of the order column, plus the minimum of
    all later blocks from a one-row-per-block summary.
    """
    block_size = block_size or auto_block_size(df, order_col)
    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    d = df.withColumn("_tk_blk", blk)
    inner = Window.partitionBy("_tk_blk").orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_tk_in", F.min(value).over(inner))
    summary = d.groupBy("_tk_blk").agg(F.min(value).alias("_tk_bmin"))
    later = Window.orderBy(F.col("_tk_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_tk_carry", F.min("_tk_bmin").over(later)).drop("_tk_bmin")
    return (d.join(summary, "_tk_blk", "left")
            .withColumn(name, F.least("_tk_in", "_tk_carry"))
            .drop("_tk_blk", "_tk_in", "_tk_carry"))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence, right_order: Sequence,
             name: str = "position") -> DataFrame:
    """Pair rows by position in their orders, up to the shorter side."""
    li = with_index(left, left_order, name=name)
    ri = with_index(right, right_order, name=name)
    return li.join(ri, name, "inner")


def append(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Concatenate and collapse duplicate rows."""
    return append(*dfs).distinct()


def sort_by(df: DataFrame, key: Column, ascending: bool = True) -> DataFrame:
    """Sort on a computed key."""
    return df.orderBy(key.asc() if ascending else key.desc())


def head(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in order (a top-k: partial top-k per task, then one merge)."""
    return df.orderBy(*_cols(order)).limit(n)


def head_distinct(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` distinct rows in order, where repeated rows are identical copies.

    Instead of deduplicating the whole table (a full shuffle), a top-k of ``k`` rows is
    taken and deduplicated; ``k`` doubles until it yields ``n`` distinct rows or the
    table is exhausted. Each round moves at most ``k`` rows per task.
    """
    order = _cols(order)
    k = n
    while True:
        top = df.orderBy(*order).limit(k)
        got = top.distinct().count()
        if got >= n or top.count() < k:
            return head(top.distinct(), n, order)
        k *= 2
