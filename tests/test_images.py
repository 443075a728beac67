"""Image tensors against a pixel-by-pixel reading of the stored bytes."""

from __future__ import annotations

import numpy as np

from tabforge.plans import photos

SIDE = photos.TENSOR_SIDE


def _expected(row) -> np.ndarray:
    img = np.frombuffer(row.data, dtype=np.uint8).reshape(row.height, row.width, row.n_channels)
    out = np.zeros((SIDE, SIDE, 3), dtype=np.float32)
    for a in range(SIDE):
        y = a * row.height // SIDE
        for b in range(SIDE):
            px = img[y, b * row.width // SIDE]
            rgb = [px[2], px[1], px[0]] if row.n_channels >= 3 else [px[0]] * 3
            out[a, b] = np.array(rgb, dtype=np.float32) / np.float32(255.0)
    return out.reshape(-1)


def test_tensors_match_the_stored_pixels(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/photos.parquet")
    got = {r.path: r.pixels for r in photos.image_tensors(spark, small_dir).collect()}
    decodable = raw.where("height != -1")
    assert set(got) == {r.path for r in decodable.select("path").collect()}
    # Every channel layout present, a few of each.
    checked = {}
    for row in decodable.orderBy("path").collect():
        if checked.get(row.n_channels, 0) >= 3:
            continue
        checked[row.n_channels] = checked.get(row.n_channels, 0) + 1
        assert np.array_equal(np.array(got[row.path], dtype=np.float32), _expected(row)), row.path
    assert checked
