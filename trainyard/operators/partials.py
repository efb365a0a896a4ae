"""Per-task partial sums computed with numpy, then summed per dataset by Spark.

Iterative fitters need, per dataset, sums over rows of vector and matrix
terms (gradients, Hessians, weighted moments).  They read the same rows again
and again, so the rows are first packed: sorted by dataset and stored in
blocks, the numbers of many rows as one piece of bytes that numpy reads as a
matrix.  Each task adds up the terms of its blocks and emits one small row per
dataset.  Spark then adds these partial rows per dataset with ``Summarizer``
(itself partially aggregated), so nothing large is shuffled.

Most datasets are small, though, and a Spark job for each step of their fits would take far longer
than the steps themselves.  A dataset of up to ``HELD_NUMBERS`` numbers is therefore held by one
task, which runs all steps on it; only larger ones are spread over the tasks as above.  Such fitters are
written once for both (see ``fit_datasets``): they ask ``Held`` or ``Spread`` data for sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainyard.session import materialize


def stack(column: pd.Series) -> np.ndarray:
    """A pandas column of equal-length arrays as a 2-D float matrix."""
    return np.vstack([np.asarray(v, dtype=float) for v in column])


def key_schema(df: DataFrame, columns: list[str]) -> str:
    """DDL of ``columns`` as typed in ``df``, for ``mapInPandas`` output schemas."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"`{c}` {types[c]}" for c in columns)


def _sendable(values: np.ndarray) -> np.ndarray:
    """A flat array; what is not a number counts as infinite, because pandas would make it null."""
    return np.nan_to_num(np.asarray(values, dtype=float).ravel(), nan=np.inf, posinf=np.inf, neginf=-np.inf)


def collected(df: DataFrame) -> list[dict]:
    """The rows of a small table as dicts; arrays of numbers come as numpy arrays."""
    table = df.toArrow()
    columns = [[v.values.to_numpy(zero_copy_only=False) for v in c] if str(c.type).startswith("list") else c.to_pylist() for c in table.columns]
    return [dict(zip(table.column_names, row, strict=True)) for row in zip(*columns, strict=True)]


def feature_units(points: DataFrame, key: list[str]) -> DataFrame:
    """Per dataset, a power of two of the size of each feature's largest value (_unit).

    Features divided by these neither overflow nor vanish when squared, and lose no digit.
    """
    x = array_to_vector(F.col("x"))
    ends = [vector_to_array(f(x)).alias(n) for f, n in ((Summarizer.max, "_high"), (Summarizer.min, "_low"))]
    size = F.zip_with("_high", "_low", lambda a, b: F.greatest(F.abs(a), F.abs(b))).alias("_size")
    power = F.transform("_size", lambda m: F.when(m > 0, F.pow(F.lit(2.0), F.floor(F.log2(m)))).otherwise(F.lit(1.0)))
    return points.groupBy(*key).agg(*ends).select(*key, size).select(*key, power.alias("_unit"))


def units_of(x: np.ndarray) -> np.ndarray:
    """What ``feature_units`` gives, for the rows of one dataset."""
    size = np.abs(x).max(axis=0)
    return np.where(size > 0, np.exp2(np.frexp(size)[1] - 1.0), 1.0)


def in_units(column: str):
    """An array of features divided by the units of ``feature_units``."""
    return F.zip_with(column, "_unit", lambda x, u: x / u).alias(column)


def packed(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` sorted by dataset and stored in blocks: key, ``rows`` (how many) and every other column as bytes.

    These columns hold numbers or, in a dataset of one width, arrays of numbers. A large dataset
    is spread over many tasks.
    """
    columns = [c for c in rows.columns if c not in key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            codes = np.stack([batch.column(k).dictionary_encode("encode").indices.to_numpy() for k in key])
            starts = np.append(0, np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1)
            sizes = np.diff(np.append(starts, batch.num_rows))
            out = [batch.column(k).take(pa.array(starts)) for k in key] + [pa.array(sizes, pa.int32())]
            for c in columns:
                parts = [batch.column(c).slice(at, n) for at, n in zip(starts, sizes, strict=True)]
                flat = [p.flatten() if pa.types.is_list(p.type) else p for p in parts]
                out.append(pa.array([p.to_numpy(zero_copy_only=False).tobytes() for p in flat], pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names=[*key, "rows", *columns])

    spread = rows.repartitionByRange(*key, F.xxhash64(*columns)).sortWithinPartitions(*key).select(*key, *columns)
    schema = f"{key_schema(rows, key)}, rows int, " + ", ".join(f"`{c}` binary" for c in columns)
    return materialize(spread.mapInArrow(run, schema), "packed-rows")


#: Columns of blocks that do not hold doubles.
_TYPES = {"draw": np.int64, "bins": np.uint8}


def blocks(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """The key and the columns of every block; ``x`` and ``bins`` are matrices of a line for each row."""
    for pdf in batches:
        names = [c for c in pdf.columns if c not in key and c != "rows"]
        for k, n, *values in zip(zip(*(pdf[c] for c in key), strict=True), pdf["rows"], *(pdf[c] for c in names), strict=True):
            found = {c: np.frombuffer(v, _TYPES.get(c, np.float64)) for c, v in zip(names, values, strict=True)}
            yield k, {c: v.reshape(n, -1) if c in ("x", "bins") else v for c, v in found.items()}


def rows_of(rows: DataFrame, chosen: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` of the datasets in ``chosen``.

    The keys, one or few per dataset, are sent to the rows: dealt out by dataset, all rows of a large one
    would go to one task.
    """
    return rows.join(F.broadcast(chosen.select(*key)), key, "left_semi").select(*rows.columns)


#: Of so few datasets or fewer, only the files that hold them are read.
_FEW = 20


def blocks_of(points: DataFrame, key: list[str], keys) -> DataFrame:
    """The blocks of the datasets in ``keys``; those of others may be among them where ``keys`` are many."""
    if not 0 < len(keys) <= _FEW:
        return points
    return points.where(reduce(lambda a, b: a | b, [
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(key, k, strict=True)]) for k in keys]))


#: Sums that a task holds before it passes them on.
_HELD_NUMBERS = 1_000_000


def partial_sums(points: DataFrame, key: list[str], terms: list[str],
                 compute: Callable[[tuple, dict[str, np.ndarray]], dict[str, np.ndarray] | None],
                 largest: tuple[str, ...] = ()) -> DataFrame:
    """Sum numpy-computed ``terms`` per dataset of packed ``points``.

    ``compute(key, block)`` receives the columns of one block (see ``blocks``) and returns one
    array per term, or None to leave the block out; the result has one row per dataset with each
    term summed over all of its rows.  Terms named in ``largest`` have one value, of which the
    greatest is kept.
    """
    schema = key_schema(points, key) + ", " + ", ".join(f"`{t}` array<double>" for t in terms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, dict[str, np.ndarray]] = {}
        numbers = 0

        def frame() -> pd.DataFrame:
            return pd.DataFrame([[*k, *(_sendable(out[t]) for t in terms)] for k, out in held.items()], columns=key + terms)

        for k, block in blocks(batches, key):
            out = compute(k, block)
            if out is None:
                continue
            out = {t: _sendable(out[t]) for t in terms}
            if k in held:
                before = held[k]
                out = {t: np.maximum(before[t], v) if t in largest else before[t] + v for t, v in out.items()}
            else:
                if numbers > _HELD_NUMBERS:
                    yield frame()
                    held.clear()
                    numbers = 0
                numbers += sum(v.size for v in out.values())
            held[k] = out
        if held:
            yield frame()

    parts = points.mapInPandas(run, schema)
    aggs = [F.max(t).alias(t) for t in largest]
    aggs += [vector_to_array(Summarizer.sum(array_to_vector(F.col(t)))).alias(t) for t in terms if t not in largest]
    return parts.groupBy(*key).agg(*aggs)


#: Numbers (parameters and sums of all datasets) that the driver holds at once while fitting.
DRIVER_NUMBERS = 8_000_000


def fit_in_groups(points: DataFrame, key: list[str], numbers: Callable,
                  fit: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``fit(points)`` for all datasets, in as many groups of datasets as the driver's memory asks for.

    ``numbers(width)`` says how many numbers a dataset of that width needs. A dataset is fitted
    in the same way whatever its group, so results do not depend on how many datasets there are.
    """
    widths = points.groupBy(*key).agg(F.max(F.size("x")).cast("double").alias("_w"))
    total = widths.agg(F.sum(numbers(F.col("_w")))).first()[0] or 0
    groups = int(total // DRIVER_NUMBERS) + 1
    if groups == 1:
        return fit(points)
    group = F.pmod(F.xxhash64(*key), F.lit(groups))
    return reduce(DataFrame.unionByName,
                  [fit(materialize(points.where(group == g), "fit-group")) for g in range(groups)])


class Spread(NamedTuple):
    """Packed rows of many datasets; their sums are Spark jobs."""

    points: DataFrame
    key: list[str]

    def sums(self, state: dict[tuple, object], terms: list[str], compute: Callable,
             largest: tuple[str, ...] = ()) -> list[tuple[tuple, dict[str, np.ndarray]]]:
        """Key and summed ``terms`` (see ``partial_sums``) of every dataset in ``state``.

        ``compute(shared)`` gives the function for a block, where ``shared.value`` is ``state``.
        """
        shared = self.points.sparkSession.sparkContext.broadcast(state)
        rows = collected(partial_sums(blocks_of(self.points, self.key, state), self.key, terms, compute(shared), largest))
        shared.unpersist()
        return [(tuple(r[c] for c in self.key), r) for r in rows]


class Held(NamedTuple):
    """All rows of one dataset in the memory of a task; gives sums as ``Spread`` does."""

    key: tuple
    block: dict[str, np.ndarray]

    def sums(self, state: dict[tuple, object], terms: list[str], compute: Callable,
             largest: tuple[str, ...] = ()) -> list[tuple[tuple, dict[str, np.ndarray]]]:
        out = compute(SimpleNamespace(value=state))(self.key, self.block)
        return [] if out is None else [(self.key, {t: _sendable(out[t]) for t in terms})]


#: Numbers (rows times features) of the largest dataset that one task fits alone: 32 MB.
HELD_NUMBERS = 4_000_000

_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
          "array<double>": pa.list_(pa.float64())}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{c}` {kind}" for c, kind in columns.items())


def _held(k: tuple, table: pa.Table, key: list[str]) -> Held:
    block = {}
    for name in table.column_names:
        if name not in key:
            column = table.column(name).combine_chunks()
            nested = pa.types.is_list(column.type)
            values = (column.flatten() if nested else column).to_numpy(zero_copy_only=False)
            # Column by column, numpy sums the few features of many rows several times faster.
            block[name] = np.asfortranarray(values.reshape(table.num_rows, -1)) if nested else values
    return Held(k, block)


def fit_datasets(points: DataFrame, key: list[str], columns: dict[str, str], numbers: Callable,
                 fit_held: Callable[[Held], list], fit_spread: Callable[[DataFrame], list]) -> DataFrame:
    """The fitted ``columns`` (name and type) of every dataset in ``points`` (key, x and others).

    ``fit_held`` gets one dataset within a task, ``fit_spread`` a table of large ones; both return
    rows of key and columns. For ``numbers`` see ``fit_in_groups``.
    """
    schema = f"{key_schema(points, key)}, {_ddl(columns)}"

    def run(k: tuple, table: pa.Table) -> pa.Table:
        rows = fit_held(_held(tuple(v.as_py() for v in k), table, key))
        types = [*(table.schema.field(c).type for c in key), *(_ARROW[kind] for kind in columns.values())]
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)], names=[*key, *columns])

    def spread(part: DataFrame) -> DataFrame:
        return materialize(spark.createDataFrame(fit_spread(part), schema), "fitted")

    def fitted(small: DataFrame) -> DataFrame:
        # The rows are few for the work they make, so the number of tasks must not follow from their size.
        return materialize(small.repartition(tasks, *key).groupBy(*key).applyInArrow(run, schema), "fitted")

    spark = points.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    sizes = points.groupBy(*key).agg(F.sum(F.size("x")).alias("_n"))
    large = materialize(sizes.where(F.col("_n") > HELD_NUMBERS).select(*key), "large-datasets")
    if large.isEmpty():
        return fitted(points)
    found = fitted(points.join(F.broadcast(large), key, "left_anti").select(*points.columns))
    rest = materialize(points.join(F.broadcast(large), key, "left_semi").select(*points.columns), "large-points")
    return found.unionByName(fit_in_groups(rest, key, numbers, spread))


# Largest parameter table shipped to every task as a broadcast variable.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def _too_large(params: DataFrame, columns: list[str]) -> bool:
    """Whether the arrays in ``columns`` take more than ``BROADCAST_LIMIT_BYTES``."""
    sizes = params.select(*[F.coalesce(F.size(c), F.lit(0)) for c in columns])
    total = sizes.groupBy().sum().first()
    return sum(v or 0 for v in total) * 8 > BROADCAST_LIMIT_BYTES


def with_params(rows: DataFrame, params: DataFrame, key: list[str], columns: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the parameters (arrays in ``columns``) of their dataset.

    Parameters are sent to the rows, so that those of a large dataset stay spread over the tasks;
    only more than ``BROADCAST_LIMIT_BYTES`` of them are joined by a shuffle.
    """
    found = params.select(*key, *columns)
    return rows.join(found if _too_large(params, columns) else F.broadcast(found), key, how)


def broadcast_params(params: DataFrame, key: list[str], columns: list[str]):
    """Per-dataset parameters as a broadcast ``{key tuple: row dict}``, or None.

    Parameters are a few numbers per dataset, but their total still grows
    with the number of datasets, so the size is measured first (rows times
    array lengths) and ``None`` is returned above ``BROADCAST_LIMIT_BYTES``;
    callers then join the parameters to the rows instead.
    """
    if _too_large(params, columns):
        return None
    table = {tuple(r[k] for k in key): {c: r[c] for c in columns}
             for r in params.select(*key, *columns).collect()}
    return params.sparkSession.sparkContext.broadcast(table)
