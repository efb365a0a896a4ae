"""Shards along a Hilbert curve, so that a filter on any of several columns reads few files.

Each dimension is cut into levels at its own quantiles, a row's levels give its place on the
curve, and the rows in curve order are cut into runs of equal row count. Everything here is
DataFrame functions; the one shuffle moves the columns that are passed in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainyard.llm.storage import shuffle_width, staged

#: At most so many rows of a shard lie in one folder of files.
FILE_ROWS = 50_000


def _curve_tables(dims: int) -> tuple[list[int], list[int]]:
    """For every orientation of the curve in a cell and every sub-cell: the sub-cell's place
    on the curve, and the orientation there.

    An orientation is the corner where the curve enters and the axis along which it leaves.
    """
    size, full = 1 << dims, (1 << dims) - 1

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & full

    def gray(x: int) -> int:
        return x ^ (x >> 1)

    def trailing_ones(x: int) -> int:
        return (~x & (x + 1)).bit_length() - 1

    place_of = {gray(w): w for w in range(size)}
    places, following = [], []
    for corner in range(size):
        for axis in range(dims):
            for cell in range(size):
                w = place_of[turn(cell ^ corner, -(axis + 1))]
                enter = gray(2 * ((w - 1) // 2)) if w else 0
                along = 0 if not w else trailing_ones(w - 1 if w % 2 == 0 else w) % dims
                places.append(w)
                following.append((corner ^ turn(enter, axis + 1)) * dims + (axis + along + 1) % dims)
    return places, following


def curve_index(levels: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point whose coordinates have ``bits`` bits each."""
    dims = len(levels)
    places, following = (F.array(*map(F.lit, t)) for t in _curve_tables(dims))

    def step(state: Column, bit: Column) -> Column:
        cell = sum((_bit(x, bit) * (1 << k) for k, x in enumerate(levels)), F.lit(0))
        at = state["way"] * (1 << dims) + cell
        return F.struct(F.get(following, at).alias("way"), (state["place"] * (1 << dims) + F.get(places, at)).alias("place"))

    start = F.struct(F.lit(0).alias("way"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.array(*(F.lit(b) for b in reversed(range(bits)))), start, step, lambda state: state["place"])


def _bit(x: Column, place: Column) -> Column:
    return F.floor(x / F.pow(F.lit(2), place)).cast("int") % 2


def _levels(df: DataFrame, dims: list[str], bits: int) -> list[Column]:
    """Each dimension as 0 to 2**bits - 1, cut at its quantiles; null is 0.

    Text is ordered by its checksum: equal values share a level, which is what a filter needs.
    """
    kinds = dict(df.dtypes)
    number = {c: F.crc32(F.col(f"`{c}`").cast("binary")) if kinds[c] == "string" else F.col(f"`{c}`").cast("double") for c in dims}
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(x, shares).alias(f"c{k}") for k, x in enumerate(number.values()))).first()
    out = []
    for k, x in enumerate(number.values()):
        above = [F.when(x >= F.lit(c), 1).otherwise(0) for c in cuts[k] or []]
        out.append(F.coalesce(sum(above, F.lit(0)), F.lit(0)))
    return out


def shard_along_curve(df: DataFrame, n_shards: int, dims: list[str], tie: str, bits: int = 4) -> DataFrame:
    """``df`` with its place on the curve, its shard and its slot within the shard.

    Shards hold runs of the curve; their row counts differ by one at most, whatever the data.
    ``tie`` orders rows at one place. Null values count as the lowest level; rows that are
    equal in all dimensions and ``tie`` are ordered arbitrarily, each with a slot of its own.
    An empty table gives no rows. Added columns: curve long, shard int, slot long; the input
    must not have columns of these names.
    """
    spark = df.sparkSession
    placed = df.withColumn("curve", curve_index(_levels(df, dims, bits), bits))
    in_order = placed.repartitionByRange(shuffle_width(spark), "curve", tie).sortWithinPartitions("curve", tie)
    # The number is the partition in the upper bits and the row's position in it in the lower 33.
    numbered = staged(in_order.withColumn("number", F.monotonically_increasing_id()), "curve-order")
    part, position = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    counts = {r["part"]: r["n"] for r in numbered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return numbered.drop("number").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    before, total = {}, 0
    for k in sorted(counts):
        before[k], total = total, total + counts[k]
    offsets = F.broadcast(spark.createDataFrame(sorted(before.items()), "part long, before long"))  # a row a partition
    shard = F.expr(f"(rank * {n_shards}) div {total}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (numbered.withColumn("part", part).join(offsets, "part").withColumn("rank", F.col("before") + position)
            .withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .withColumn("shard", F.col("shard").cast("int")).drop("part", "before", "number", "rank"))


def write_shards(sharded: DataFrame, path: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Write each shard as its own folder of Parquet files and read them all back.

    A shard's files lie in ``shard=N/slots=K``: slots K * file_rows and up, rows in slot order.
    Tasks write what they hold, so no shard has to pass through one task. The input must not
    have a column named slots.
    """
    ranged = sharded.withColumn("slots", F.expr(f"slot div {file_rows}"))
    (ranged.sortWithinPartitions("shard", "slots", "slot").write.option("compression", "zstd")
     .partitionBy("shard", "slots").parquet(path))
    return sharded.sparkSession.read.schema(ranged.schema).parquet(path).select(*sharded.columns)
