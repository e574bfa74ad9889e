"""Test image jobs against per-pixel Python reference implementations."""

import math
import weakref
from fractions import Fraction
from itertools import product

from tallyloom.operators.images import _map_gray
from tallyloom.plans.media.jobs import photo_edges, photo_grayscale
from tallyloom.sources.tables import read_table
from tests.support import assert_rows_equal

SOBEL_WEIGHTS = {-1: 1, 0: 2, 1: 1}


def load_grayscale_photos(spark, data_dir):
    for photo_id, height, width, channels, pixels in read_table(
        spark, data_dir, "photos"
    ).collect():
        if (
            min(height or 0, width or 0) > 0
            and channels == 3
            and len(pixels or b"") == height * width * 3
        ):
            luma_values = (
                Fraction(114 * b + 587 * g + 299 * r, 1000)
                for b, g, r in zip(pixels[::3], pixels[1::3], pixels[2::3])
            )
            yield photo_id, height, width, bytes(
                math.floor(luma + Fraction(1, 2)) for luma in luma_values
            )


def edge_mask(gray, height, width):
    def get_pixel(row, col):
        return gray[min(max(row, 0), height - 1) * width + min(max(col, 0), width - 1)]

    pixels = list(product(range(height), range(width)))
    gx = {
        (r, c): sum(
            w * (get_pixel(r + d, c + 1) - get_pixel(r + d, c - 1))
            for d, w in SOBEL_WEIGHTS.items()
        )
        for r, c in pixels
    }
    gy = {
        (r, c): sum(
            w * (get_pixel(r + 1, c + d) - get_pixel(r - 1, c + d))
            for d, w in SOBEL_WEIGHTS.items()
        )
        for r, c in pixels
    }
    magnitude = {pixel: abs(gx[pixel]) + abs(gy[pixel]) for pixel in pixels}

    def is_local_maximum(r, c):
        angle = math.degrees(math.atan2(abs(gy[r, c]), abs(gx[r, c])))
        dr, dc = (
            (0, 1)
            if angle < 22.5
            else (1, 0) if angle > 67.5 else (1, 1 if gx[r, c] * gy[r, c] > 0 else -1)
        )
        before, current, after = (
            magnitude.get((r + step * dr, c + step * dc), 0) for step in (-1, 0, 1)
        )
        return current > before and (current > after if dr and dc else current >= after)

    candidates = {
        pixel for pixel in pixels if magnitude[pixel] > 100 and is_local_maximum(*pixel)
    }
    edges, frontier = set(), {pixel for pixel in candidates if magnitude[pixel] > 200}
    while frontier:
        edges |= frontier
        frontier = {
            (r + dr, c + dc)
            for r, c in frontier
            for dr, dc in product(SOBEL_WEIGHTS, SOBEL_WEIGHTS)
        } & candidates - edges
    return bytes(255 * (pixel in edges) for pixel in pixels)


def test_grayscale(spark, data_dir):
    expected = [
        (*photo, sum(photo[-1]) / len(photo[-1]))
        for photo in load_grayscale_photos(spark, data_dir)
    ]
    assert_rows_equal(photo_grayscale(spark, data_dir), expected)


def test_worker_limits_buffered_results_for_large_batch(spark):
    shape_exprs = ["128 AS height", "128 AS width", "3 AS channels"]
    solid_images_df = spark.range(500, numPartitions=1).selectExpr(
        "id", *shape_exprs, "binary(repeat(char(id % 100), 49152)) AS pixels"
    )
    image_refs = []

    def count_live_images(gray):
        image_refs.append(weakref.ref(gray))
        return gray, sum(ref() is not None for ref in image_refs)

    actual = _map_gray(
        solid_images_df, "id", count_live_images, "gray binary, n_held bigint"
    ).collect()
    assert [(row.id, row.gray) for row in actual] == [
        (i, bytes([i % 100]) * 128**2) for i in range(500)
    ]
    assert max(row.n_held for row in actual) <= 32


def test_edge_detection_matches_reference_and_reports_skipped_photos(
    spark, data_dir, tmp_path
):
    masks = [
        (photo_id, h, w, edge_mask(gray, h, w))
        for photo_id, h, w, gray in load_grayscale_photos(spark, data_dir)
    ]
    assert_rows_equal(
        photo_edges(spark, data_dir, str(tmp_path)),
        [(*row, row[-1].count(255)) for row in masks],
    )
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_photos"))
    assert (
        skipped_df.count() + len(masks) == read_table(spark, data_dir, "photos").count()
    )
