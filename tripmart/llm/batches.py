"""Helpers for running NumPy code on Spark's Arrow batches in size-bounded chunks of text."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.sources.files import create_binary_file
from tripmart.sources.scratch import create_scratch_folder

CHUNK_BYTES = 1 << 20
ARRAY_SLICES_SCHEMA = "slice int, values binary"
SLICE_LENGTH = 2048
# For rows of around 1 MB, where the default batch sizes would exhaust executor memory.
SINGLE_ROW_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}

ColumnarData = Mapping[str, Sequence] | pa.Table | pa.RecordBatch

_shipping = threading.Lock()
_shipped_to = weakref.WeakSet()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnarData],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about :data:`CHUNK_BYTES` of ``text`` each. Texts are never split."""
    return map_partition_chunks(df, lambda chunks: map(func, chunks), schema)


def map_partition_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnarData]],
    schema: str | StructType,
) -> DataFrame:
    """Like :func:`map_chunks`, but pass ``func`` all chunks of a partition to allow map-side aggregation."""
    return map_partition_batches(
        df,
        lambda batches: func(
            chunk for batch in batches for chunk in _iter_chunks(batch)
        ),
        schema,
    )


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnarData]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches, without rechunking."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnarData],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The grouping keys must keep the group size bounded."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], ColumnarData],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each pair of size-bounded groups. Either side may be empty."""
    arrow_schema = _prepare_arrow_udf(left.sparkSession, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _to_arrow_table(func(lhs, rhs), arrow_schema), schema
    )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode each text, treating null as empty and substituting replacement characters for invalid UTF-8."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Serialize each array segment between consecutive bounds as a binary value."""
    return [values[start:end].tobytes() for start, end in zip(bounds[:-1], bounds[1:])]


def unpack_segments(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by :func:`pack_segments` into a flat array and its segment bounds."""
    segments = column.to_pylist()
    return (
        np.frombuffer(b"".join(segments), dtype),
        lengths_to_bounds(map(len, segments)) // np.dtype(dtype).itemsize,
    )


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values, or a list array of structs from a mapping of field names to values."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(
            [pa.array(field) for field in values.values()], list(values)
        )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_array_slices(array: np.ndarray) -> ColumnarData:
    """Split a task's partial sum into :data:`ARRAY_SLICES_SCHEMA` rows for :func:`sum_arrays`."""
    bounds = np.arange(0, array.size + SLICE_LENGTH, SLICE_LENGTH)
    return {
        "slice": np.arange(len(bounds) - 1),
        "values": pack_segments(array.astype(np.float32).ravel(), bounds),
    }


def sum_arrays(slices_df: DataFrame, size: int) -> np.ndarray:
    """Sum per-task arrays element-wise on the executors, so the driver collects one array regardless of task count."""

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slice_id, values in zip(batch["slice"].to_pylist(), batch["values"]):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                    values.as_buffer(), np.float32
                ).astype(np.float64)
        if sums:
            totals = [total.astype(np.float32).tobytes() for total in sums.values()]
            yield pa.record_batch(
                {"slice": pa.array(sums.keys(), pa.int32()), "values": totals}
            )

    summed = (
        slices_df.repartition("slice")
        .mapInArrow(sum_slices, ARRAY_SLICES_SCHEMA)
        .toArrow()
        .sort_by("slice")
    )
    return (
        unpack_segments(summed["values"], np.float32)[0]
        if len(summed)
        else np.zeros(size, np.float32)
    )


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _to_arrow_table(columns: ColumnarData, arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def _prepare_arrow_udf(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    with _shipping:
        if spark.sparkContext not in _shipped_to:
            _ship_package(spark)
            _shipped_to.add(spark.sparkContext)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, so it does not have to be installed on them."""
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(package, resources.files(package))]
        for path, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                )
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    archive_path = f"{create_scratch_folder(spark)}/{package}_source.zip"
    create_binary_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
