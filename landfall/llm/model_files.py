"""Store a large model's arrays in shared storage, where tasks read them with PyArrow.

On a mounted file system, arrays are memory-mapped, so all tasks on a machine share one copy in the page cache. The
mount must support concurrent writes to different ranges of one file. On any other store, each worker loads a copy.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from landfall.llm.batches import get_worker_cached

_SIZE_BYTES = 8


@dataclass(frozen=True)
class WeightTable:
    """Weights and their curvatures, partitioned into stripes of ``width``.

    Attributes:
        parts: URIs of Parquet datasets partitioned by ``stripe``, each with the same number of stripes. Empty before
            the first update, and not needed once a trained table has a ``flat`` file.
        flat: the path of a file that stores all weights contiguously, if the file system is mounted.
    """

    size: int
    width: int
    parts: tuple[str, ...] = ()
    flat: str | None = None

    @property
    def stripes(self) -> int:
        return self.size // self.width

    def read(self, stripe: int, column: str, default: float = 0.0) -> np.ndarray:
        """Read one stripe's ``weights`` or ``curvature``, filled with ``default`` if the table has no parts."""
        if not self.parts:
            return np.full(self.width, default, np.float32)
        file_system, folder = _resolve_filesystem(
            self.parts[stripe * len(self.parts) // self.stripes]
        )
        row = pq.read_table(
            f"{folder}/stripe={stripe}",
            columns=[column],
            filesystem=file_system,
            use_threads=False,
        )
        return unpack_array(row[column][0].as_py(), np.float32)

    def weights(self) -> np.ndarray:
        """Load all weights. A memory-mapped file uses disk space while the result is referenced, even if deleted."""
        return (
            np.asarray(np.memmap(self.flat, np.float32, "r"))
            if self.flat
            else get_worker_cached(WeightTable._copy, self)
        )

    def flattened(self, spark: SparkSession, folder_uri: str) -> "WeightTable":
        """Return the table with a ``flat`` file, written in parallel to a new folder. A no-op on unmounted storage."""
        file_system, folder = _resolve_filesystem(folder_uri)
        if not isinstance(file_system, LocalFileSystem):
            return self
        path = f"{folder}/weights.float32"
        file_system.create_dir(folder)
        with open(path, "xb") as file:
            file.truncate(self.size * np.float32().nbytes)

        def write_stripes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with open(path, "r+b") as file:
                for stripe in (
                    stripe for batch in batches for stripe in batch["id"].to_pylist()
                ):
                    weights = self.read(stripe, "weights")
                    file.seek(stripe * weights.nbytes)
                    file.write(weights)
            return iter(())

        spark.range(self.stripes).mapInArrow(write_stripes, "id long").collect()
        return replace(self, flat=path)

    def _copy(self) -> np.ndarray:
        weights = np.empty((self.stripes, self.width), np.float32)
        for stripe in range(self.stripes):
            weights[stripe] = self.read(stripe, "weights")
        return weights.ravel()


def write_arrays(folder_uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named 1-D arrays to an Arrow IPC file in a new folder."""
    file_system, folder = _resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    row = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    with file_system.open_output_stream(
        f"{folder}/arrays.arrow"
    ) as file, pa.ipc.new_file(file, row.schema) as writer:
        writer.write(row)


def read_arrays(folder_uri: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`write_arrays`. The returned arrays are read-only."""
    file_system, folder = _resolve_filesystem(folder_uri)
    with file_system.open_input_file(f"{folder}/arrays.arrow") as file:
        row = pa.ipc.open_file(file).get_batch(0)
    return {name: row[name].values.to_numpy() for name in row.schema.names}


def packed(values: np.ndarray) -> bytes:
    """Compress a numeric array losslessly. Bytes are grouped by significance first, as the high bytes vary little."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.ravel()
    return len(planes).to_bytes(_SIZE_BYTES) + pa.compress(planes, "zstd", asbytes=True)


def unpack_array(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of :func:`packed` into a 1-D array."""
    planes = pa.decompress(
        memoryview(payload)[_SIZE_BYTES:], int.from_bytes(payload[:_SIZE_BYTES]), "zstd"
    )
    return (
        np.stack(
            np.split(np.frombuffer(planes, np.uint8), np.dtype(dtype).itemsize), axis=1
        )
        .ravel()
        .view(dtype)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return (
        LocalFileSystem(use_mmap=True)
        if isinstance(file_system, LocalFileSystem)
        else file_system
    ), path
