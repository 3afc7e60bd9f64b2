"""DataFrame steps that several of the corpus operators share."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.arrays import Batches
from clickloom.operators.joins import skew_join
from clickloom.shipping import ship_package
from clickloom.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Vectors are summed in stripes of this many numbers, first for each so many partitions.
_STRIPE_SIZE = 1 << 13
_FAN_IN = 1024

Columns = Mapping[str, object]


def as_valid_utf8(column: str = "text") -> Column:
    """A text as valid UTF-8, with null read as empty."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def document_key() -> Column:
    """A 128-bit digest of ``doc_id`` and ``text``: a row's identity where ids repeat or lack."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, "text"))).alias("doc_key")


def join_document_text(
    wanted: DataFrame, documents: DataFrame, text: Column
) -> DataFrame:
    """Add ``text`` to rows that have a ``doc_key``. A repeated document is fetched once."""
    texts = documents.select(document_key(), text).dropDuplicates(["doc_key"])
    return texts.join(wanted, "doc_key")


def exclude_doc_ids(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose ``doc_id`` (null too) is not in ``unwanted``."""
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    ids = checkpoint(unwanted.select("doc_id"))
    return skew_join(rows, ids, ["doc_id"], "left_anti", nulls_match=True).select(
        "row.*"
    )


def uniform(*columns: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random and depends only on ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and free the shuffle files that computing them took."""
    settings = rows.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP)
    settings.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        settings.set(_SHUFFLE_CLEANUP, before)


def map_batches(
    rows: DataFrame,
    work: Callable[..., Iterable[Columns]],
    ddl: str,
    *arguments: object
) -> DataFrame:
    """Run ``work(batches, *arguments)`` on each partition. It yields the columns of ``ddl``."""
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches, *arguments):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    # Plans then show which step a Python stage runs.
    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def sum_vectors(
    rows: DataFrame,
    add: Callable[..., None],
    shape: tuple[int, ...],
    *arguments: object
) -> np.ndarray:
    """The sum over all partitions of what ``add(total, batches, *arguments)`` adds to ``total``.

    Partial sums are added in stripes and in two steps, so one array of ``shape`` is all that is
    ever collected, however many partitions there are.
    """
    ddl = "stripe int, numbers binary"
    sums = map_batches(rows, _partial_stripes, ddl, add, shape, arguments)
    sums = sums.withColumn("lane", F.floor(F.spark_partition_id() / _FAN_IN))
    for keys in (["stripe", "lane"], ["stripe"]):
        sums = map_batches(sums.repartition(*keys), _add_stripes, ddl)
    total = np.zeros(shape)
    for stripe, numbers in sums.collect():
        total.reshape(-1)[stripe * _STRIPE_SIZE : (stripe + 1) * _STRIPE_SIZE] = (
            np.frombuffer(numbers)
        )
    return total


def _partial_stripes(
    batches: Batches, add: Callable[..., None], shape: tuple[int, ...], arguments: tuple
) -> Iterator[Columns]:
    total = np.zeros(shape)
    add(total, batches, *arguments)
    stripes = np.split(total.reshape(-1), range(_STRIPE_SIZE, total.size, _STRIPE_SIZE))
    yield _stripe_columns(
        {place: stripe for place, stripe in enumerate(stripes) if stripe.any()}
    )


def _add_stripes(batches: Batches) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, numbers in zip(batch["stripe"].to_pylist(), batch["numbers"]):
            totals[stripe] = totals.get(stripe, 0) + np.frombuffer(numbers.as_buffer())
    yield _stripe_columns(totals)


def _stripe_columns(stripes: Mapping[int, np.ndarray]) -> Columns:
    return {
        "stripe": list(stripes),
        "numbers": [stripe.tobytes() for stripe in stripes.values()],
    }


def add_row_numbers(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows of each group from 0, with groups of any size sorted by many tasks."""
    ranged = rows.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    places = {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
    ranged = checkpoint(ranged.withColumns(places))
    so_far = F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_range"))
    shifts = (
        ranged.groupBy(*groups, "_range")
        .agg(F.count("*").alias("_rows"), F.max(name).alias("_last"))
        .select(*groups, "_range", (so_far - 1 - F.col("_last")).alias("_shift"))
    )
    shifted = skew_join(ranged, shifts, [*groups, "_range"], nulls_match=True)
    return shifted.select(*rows.columns, (F.col(name) + F.col("_shift")).alias(name))
