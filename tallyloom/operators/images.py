"""Operators for image tables with one image per row: ``height``, ``width``, ``channels``, row-major BGR ``pixels``."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.graph import lowest_connected

# ITU-R BT.601 luma weights in BGR order, scaled by 1000.
_LUMA_WEIGHTS = (114, 587, 299)
# Emit results in chunks of about this many pixels to limit worker memory use beyond the input batch.
_CHUNK_PIXELS = 2**18


def image_validation_error() -> Column:
    """Return the reason a row is not a valid colour image, or NULL if it is valid."""
    return F.expr("""CASE
            WHEN (height > 0 AND width > 0) IS NOT TRUE THEN 'no size'
            WHEN channels IS DISTINCT FROM 3 THEN 'not three channels'
            WHEN pixels IS NULL THEN 'no pixel data'
            WHEN octet_length(pixels) != 3D * height * width THEN 'pixel data does not match the size'
        END""")


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of valid images into chunks, ending each chunk once it reaches ``_CHUNK_PIXELS`` pixels."""
    start = n_pixels = 0
    for stop, (height, width) in enumerate(
        zip(batch["height"].to_pylist(), batch["width"].to_pylist()), 1
    ):
        n_pixels += height * width
        if n_pixels >= _CHUNK_PIXELS or stop == len(batch):
            yield batch.slice(start, stop - start)
            start, n_pixels = stop, 0


def _map_gray(
    images: DataFrame, id_col: str, kernel: Callable[[np.ndarray], tuple], schema: str
) -> DataFrame:
    """Convert each valid image to grayscale and apply ``kernel``, which must return a byte plane and a scalar."""
    metadata_cols = [id_col, "height", "width"]
    output_schema = StructType(
        [*images.select(*metadata_cols).schema, *StructType.fromDDL(schema)]
    )

    def to_grayscale(height: int, width: int, pixels: bytes) -> np.ndarray:
        bgr = np.frombuffer(pixels, np.uint8).reshape(height, width, 3)
        return ((bgr @ np.array(_LUMA_WEIGHTS, np.int32) + 500) // 1000).astype(
            np.uint8
        )

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(chunk[name].to_pylist() for name in ("height", "width", "pixels")))
        planes, metrics = zip(*(kernel(to_grayscale(*row)) for row in rows))
        results = [pa.array([plane.tobytes() for plane in planes]), pa.array(metrics)]
        # Copy these columns: a zero-copy slice would keep the whole batch in memory while the next one is read.
        metadata = chunk.select(metadata_cols).take(np.arange(len(chunk)))
        return pa.record_batch([*metadata.columns, *results], names=output_schema.names)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(process_chunk, chain.from_iterable(map(_pieces, batches)))

    return (
        images.filter(image_validation_error().isNull())
        .select(*metadata_cols, "pixels")
        .mapInArrow(process, output_schema)
    )


def grayscale(images: DataFrame, id_col: str) -> DataFrame:
    """Convert each valid image to grayscale, returning ``gray`` (one byte per pixel) and ``mean_gray``."""
    return _map_gray(
        images,
        id_col,
        lambda gray: (gray, gray.mean()),
        "gray binary, mean_gray double",
    )


def _suppress_non_maxima(gray: np.ndarray) -> np.ndarray:
    """Return the Sobel magnitude ``|gx| + |gy|`` at local maxima along the gradient direction, and 0 elsewhere."""
    padded = np.pad(gray.astype(np.int32), 1, mode="edge")
    diff_x = padded[:, 2:] - padded[:, :-2]
    diff_y = padded[2:] - padded[:-2]
    gx = diff_x[:-2] + 2 * diff_x[1:-1] + diff_x[2:]
    gy = diff_y[:, :-2] + 2 * diff_y[:, 1:-1] + diff_y[:, 2:]
    magnitude = np.abs(gx) + np.abs(gy)
    neighbours = np.lib.stride_tricks.sliding_window_view(
        np.pad(magnitude, 1), gray.shape
    )

    # |gy| < tan(22.5 deg) * |gx| is equivalent to (|gx| + |gy|)^2 < 2 * gx^2, which is exact in integer arithmetic.
    is_local_max = np.select(
        [magnitude**2 < 2 * gx**2, magnitude**2 < 2 * gy**2, gx * gy > 0],
        [
            (magnitude > neighbours[1, 0]) & (magnitude >= neighbours[1, 2]),
            (magnitude > neighbours[0, 1]) & (magnitude >= neighbours[2, 1]),
            (magnitude > neighbours[0, 0]) & (magnitude > neighbours[2, 2]),
        ],
        (magnitude > neighbours[0, 2]) & (magnitude > neighbours[2, 0]),
    )
    return magnitude * is_local_max


def _hysteresis_threshold(magnitude: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the pixels above ``low`` whose 8-connected component contains a pixel above ``high``."""
    padded = np.pad(magnitude, 1)
    flat, stride = padded.ravel(), padded.shape[1]
    candidates = np.flatnonzero(flat > low)
    neighbours = candidates[:, None] + np.array([1, stride - 1, stride, stride + 1])
    linked = flat[neighbours] > low
    labels = lowest_connected(
        len(candidates),
        linked.nonzero()[0],
        np.searchsorted(candidates, neighbours[linked]),
    )
    edges = np.zeros(padded.shape, bool)
    edges.flat[candidates] = np.isin(labels, labels[flat[candidates] > high])
    return edges[1:-1, 1:-1]


def edge_map(
    images: DataFrame, id_col: str, low: int = 100, high: int = 200
) -> DataFrame:
    """Detect edges in each valid image (Canny 1986), returning ``edge_mask`` (0 or 255) and ``n_edge_pixels``."""

    def detect_edges(gray: np.ndarray) -> tuple:
        edges = _hysteresis_threshold(_suppress_non_maxima(gray), low, high)
        return edges * np.uint8(255), edges.sum()

    return _map_gray(
        images, id_col, detect_edges, "edge_mask binary, n_edge_pixels bigint"
    )
