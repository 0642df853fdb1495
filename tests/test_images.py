"""Image scoring holds one batch of prepared pixels at a time and keeps every image."""

from __future__ import annotations

import numpy as np

from tessera.operators import media as M


def _counting():
    """A decoder, and a network whose output tells how many images were decoded when it ran."""
    decoded = []

    def decoder(data: bytes):
        decoded.append(1)
        return None if data == b"broken" else np.full((4, 6, 3), data[0], dtype="uint8")

    def network(pixels: np.ndarray) -> np.ndarray:
        return np.array([[len(decoded), len(pixels)]] * len(pixels), dtype="float32")

    return decoder, network


def _stored(spark):
    """100 images made up for the test, the last ten of them unreadable."""
    rows = [(f"p{i}", f"f{i:03}", bytearray(b"broken" if i >= 90 else bytes([i])), 6) for i in range(100)]
    return spark.createDataFrame(rows, "post_id string, path string, content binary, size long").coalesce(1)


def test_images_are_embedded_as_soon_as_a_batch_is_ready(spark):
    decoder, network = _counting()
    rows = M.embed_images(_stored(spark), network, decoder, batch=32).orderBy("path").collect()
    assert [(r["post_id"], r["path"]) for r in rows] == [(f"p{i}", f"f{i:03}") for i in range(90)]
    assert [tuple(r["embedding"]) for r in rows] == [(32, 32)] * 32 + [(64, 32)] * 32 + [(100, 26)] * 26


def test_images_are_classified_as_soon_as_a_batch_is_ready(spark):
    decoder, network = _counting()
    # The first label leads by the number of images decoded beyond the first 50.
    rows = M.classify_images(_stored(spark), lambda px: network(px) - [50, len(px)], ["dog", "bus"], 1, decoder, 32).orderBy("path").collect()
    assert [r["path"] for r in rows] == [f"f{i:03}" for i in range(100)]
    assert [r["status"] for r in rows] == ["ok"] * 90 + ["error"] * 10
    assert [r["meta_category"] for r in rows] == ["vehicles"] * 32 + ["animals"] * 58 + [None] * 10


def test_a_very_long_image_is_cropped_before_it_is_enlarged():
    wide = np.arange(3 * 9000, dtype="uint32").reshape(1, 9000, 3).astype("uint8")
    cut = M.prepare_pixels(wide)
    middle = (9000 * 256 - 224) // 2 // 256
    expected = (wide[0, middle] / 255.0 - M.NORM_MEAN) / M.NORM_STD
    assert cut.shape == (3, 224, 224) and np.allclose(cut[:, 0, 0], expected, atol=1e-5)
