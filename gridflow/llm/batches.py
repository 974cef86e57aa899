"""Batches of texts stored as flat byte arrays, for vectorized NumPy processing inside a Spark task."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridflow.shipping import ship_package

SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield slices of whole texts totalling at most `max_bytes`. A longer text gets its own slice."""
        for row_slice in iter_bounded_slices(self.offsets, max_bytes):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
        # Arrow's allocator would otherwise retain the slices' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of the items delimited by `offsets`. Each spans at most `limit` or contains a single item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of `values` between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of an Arrow list array. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to a float64 matrix, zero-padding the shorter ones."""
    values, offsets = flatten_list_array(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as the empty string."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[Texts], Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column to a struct with the fields in `schema_ddl`.

    `batch_fn` receives a size-bounded slice of whole texts and returns one array per field. Only the text column is
    sent from the JVM to Python.
    """
    ship_package(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for _, batch in Texts.of(texts).slices():
            columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(batch), arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    # Marked non-deterministic only to prevent a downstream filter from making Spark evaluate the UDF twice.
    text_udf = arrow_udf(apply, schema).asNondeterministic()
    return lambda text: text_udf(to_utf8_bytes(text))


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate `expr` once per row and add the columns derived from it, replacing any with the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def with_text_fields(
    df: DataFrame, text_col: str, batch_fn: Callable[[Texts], Sequence], schema_ddl: str
) -> DataFrame:
    """Apply `batch_fn` to `text_col` and add its output fields as columns, replacing any with the same name."""
    field_names = StructType.fromDDL(schema_ddl).names
    udf_result = make_text_udf(df.sparkSession, batch_fn, schema_ddl)(text_col)
    return with_derived_columns(
        df, udf_result, lambda struct: {name: struct[name] for name in field_names}
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"
