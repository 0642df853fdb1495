"""Post images: storing fetched bytes, listing stored files, pixel statistics, classification, embeddings.

Images are kept as binary rows in Parquet partitioned by the post's date
(``year=/month=/day=``), with one logical path per image. Millions of small
images then live in a few large files, listing them reads only the name,
path and size columns, and date filters prune whole folders.

Pixel work runs in Arrow batches on the executors. The built-in decoder reads
uncompressed BMP; other formats are reported as unreadable unless a decoder
is supplied.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Extension from the response's content type, in this order.
IMAGE_EXT_MAP = {"image/jpeg": ".jpg", "image/png": ".png", "image/gif": ".gif", "image/webp": ".webp",
                 "image/bmp": ".bmp"}
URL_EXTENSIONS = [".jpg", ".jpeg", ".png", ".gif", ".webp", ".bmp"]
DEFAULT_EXT = ".jpg"
# Label keywords of each meta category, tried in this order; the first group with a substring hit wins.
META_CATEGORIES = {
    "animals": ["dog", "cat", "bird", "fish", "snake", "turtle", "rabbit", "hamster", "bear", "wolf", "fox", "deer",
                "horse", "elephant", "lion", "tiger", "monkey", "gorilla", "penguin", "eagle", "owl", "shark",
                "whale", "dolphin", "frog", "lizard", "spider", "bee", "butterfly", "ant"],
    "food": ["pizza", "burger", "sandwich", "salad", "soup", "cake", "bread", "pasta", "sushi", "fruit", "ice cream",
             "chocolate", "coffee", "wine", "beer", "steak", "chicken", "rice", "cheese", "egg"],
    "vehicles": ["car", "truck", "bus", "motorcycle", "bicycle", "airplane", "boat", "train", "helicopter", "rocket",
                 "taxi"],
    "electronics": ["laptop", "computer", "phone", "television", "monitor", "keyboard", "mouse", "camera",
                    "headphone", "speaker", "tablet", "printer"],
    "nature": ["mountain", "ocean", "lake", "river", "forest", "desert", "beach", "volcano", "waterfall", "sunset",
               "sunrise", "cloud", "snow"],
    "people": ["person", "man", "woman", "child", "baby", "face", "hand", "group"],
    "buildings": ["house", "building", "church", "castle", "bridge", "tower", "palace", "skyscraper", "mosque",
                  "temple", "school", "hospital"],
}
# Per-channel mean and standard deviation used to normalize model input.
NORM_MEAN = [0.485, 0.456, 0.406]
NORM_STD = [0.229, 0.224, 0.225]


def image_extension(url: F.Column, content_type: F.Column) -> F.Column:
    ct = F.coalesce(content_type, F.lit(""))
    expr = None
    for mime, ext in IMAGE_EXT_MAP.items():
        cond = ct.contains(mime)
        expr = F.when(cond, F.lit(ext)) if expr is None else expr.when(cond, F.lit(ext))
    bare = F.lower(F.substring_index(F.coalesce(url, F.lit("")), "?", 1))
    for ext in URL_EXTENSIONS:
        expr = expr.when(bare.endswith(ext), F.lit(ext))
    return expr.otherwise(F.lit(DEFAULT_EXT))


def _known_paths(spark: SparkSession, root: str) -> DataFrame | None:
    """Paths of the images under ``root``; None before the first were stored."""
    try:
        return spark.read.parquet(root).select("path")
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def store_media(fetched: DataFrame, root: str) -> DataFrame:
    """Keep usable downloads and store them as binary rows under the post date.

    ``fetched`` has ``post_id, image_index, url, status, content_type,
    content`` and the post's ``created_utc``. Kept: status 200 with an
    ``image/*`` or ``application/octet-stream`` type. Each image is named
    ``{post}_{index}{ext}``. One that ``root`` already holds is not stored again.
    Returns, per post, the stored paths in index order.
    """
    ct = F.coalesce(F.col("content_type"), F.lit(""))
    ok = (F.col("status") == 200) & (ct.startswith("image/") | ct.contains("application/octet-stream"))
    ts = F.try_to_timestamp(F.col("created_utc"))
    from tessera.functions.time import utc_format
    rows = (fetched.where(ok)
            .withColumn("year", utc_format(ts, "yyyy")).withColumn("month", utc_format(ts, "MM"))
            .withColumn("day", utc_format(ts, "dd"))
            .withColumn("name", F.concat(F.col("post_id"), F.lit("_"), F.col("image_index").cast("string"),
                                         image_extension(F.col("url"), F.col("content_type"))))
            .withColumn("path", F.concat_ws("/", F.lit(root.rstrip("/")), F.concat(F.lit("year="), "year"),
                                            F.concat(F.lit("month="), "month"), F.concat(F.lit("day="), "day"), "name"))
            .withColumn("size", F.length("content").cast("long")))
    known = _known_paths(fetched.sparkSession, root)
    new = rows if known is None else rows.join(known, "path", "left_anti")
    (new.select("post_id", "image_index", "name", "path", "content_type", "size", "content", "year", "month", "day")
     .write.mode("append").partitionBy("year", "month", "day").parquet(root))
    stored = rows.select("post_id", "image_index", "path")
    return stored.groupBy("post_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("image_index", "path"))), lambda s: s["path"])
        .alias("image_paths"))


def list_media(spark, root: str) -> DataFrame:
    """Stored images found recursively under the date folders: name, path, size (bytes not read)."""
    return spark.read.parquet(root).select("name", "path", "size", "year", "month", "day")


def decode_bmp(data: bytes):
    """Pixels (H x W x 3, RGB, uint8) of an uncompressed 24/32-bit BMP, or None."""
    try:
        if data[:2] != b"BM":
            return None
        offset = struct.unpack_from("<I", data, 10)[0]
        width, height = struct.unpack_from("<ii", data, 18)
        bpp = struct.unpack_from("<H", data, 28)[0]
        compression = struct.unpack_from("<I", data, 30)[0]
        if bpp not in (24, 32) or compression not in (0, 3) or width <= 0 or height == 0:
            return None
        step = bpp // 8
        row = (width * step + 3) & ~3
        h = abs(height)
        raw = np.frombuffer(data, dtype=np.uint8, count=row * h, offset=offset).reshape(h, row)
        px = raw[:, : width * step].reshape(h, width, step)[:, :, :3][:, :, ::-1]
        return px[::-1] if height > 0 else px
    except Exception:
        return None


Decoder = Callable[[bytes], "np.ndarray | None"]

STATS_SCHEMA = ("path string, readable boolean, width int, height int, aspect_ratio double, brightness double, "
                "mean_r double, mean_g double, mean_b double, size_kb long")


def image_stats(stored: DataFrame, decoder: Decoder = decode_bmp) -> DataFrame:
    """Width, height, aspect ratio (2 decimals), brightness, mean R, G, B and whole KB per image."""
    def run(batches):
        for pdf in batches:
            out = []
            for path, content, size in zip(pdf["path"], pdf["content"], pdf["size"]):
                px = decoder(bytes(content)) if content is not None else None
                if px is None:
                    out.append((path, False, None, None, None, None, None, None, None, int(size or 0) // 1024))
                    continue
                h, w = px.shape[:2]
                means = px.reshape(-1, 3).astype("float64").mean(axis=0)
                out.append((path, True, int(w), int(h), round(w / h, 2), float(means.mean()),
                            float(means[0]), float(means[1]), float(means[2]), int(size) // 1024))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in STATS_SCHEMA.split(", ")])

    return stored.select("path", "content", "size").mapInPandas(run, STATS_SCHEMA)


def prepare_pixels(px: np.ndarray, resize: int = 256, crop: int = 224) -> np.ndarray:
    """Shorter side to ``resize`` (nearest neighbour), centre crop, scale to [0, 1] and normalize (C x H x W)."""
    h, w = px.shape[:2]
    scale = resize / min(h, w)
    nh, nw = max(crop, round(h * scale)), max(crop, round(w * scale))
    rows = np.minimum((np.arange(nh) / scale).astype(int), h - 1)
    cols = np.minimum((np.arange(nw) / scale).astype(int), w - 1)
    top, left = (nh - crop) // 2, (nw - crop) // 2
    cut = px[rows[top:top + crop]][:, cols[left:left + crop]].astype("float32") / 255.0
    norm = (cut - np.array(NORM_MEAN, dtype="float32")) / np.array(NORM_STD, dtype="float32")
    return norm.transpose(2, 0, 1)


def _prepared(contents: pd.Series, decoder: Decoder, batch: int) -> Iterator[tuple[list[int], np.ndarray]]:
    """Positions and prepared pixels of the readable images, at most ``batch`` at a time.

    Prepared pixels take hundreds of times the space of a small file, so only one
    batch of them is held.
    """
    at, arrays = [], []
    for i, content in enumerate(contents):
        px = decoder(bytes(content)) if content is not None else None
        if px is None:
            continue
        at.append(i)
        arrays.append(prepare_pixels(px))
        if len(at) == batch:
            yield at, np.stack(arrays)
            at, arrays = [], []
    if at:
        yield at, np.stack(arrays)


def meta_category(label: Column) -> Column:
    """The first category with a keyword inside ``label``, else other; NULL stays NULL."""
    found = F.lit("other")
    for category, words in reversed(META_CATEGORIES.items()):
        found = F.when(F.lower(label).rlike("|".join(words)), category).otherwise(found)
    return F.when(label.isNotNull(), found)


CLASSIFY_SCHEMA = ("path string, status string, top_labels array<string>, top_scores array<double>")


def classify_images(stored: DataFrame, model, labels: list[str], top_k: int = 5,
                    decoder: Decoder = decode_bmp, batch: int = 32) -> DataFrame:
    """Score prepared images with ``model`` (a batch N x 3 x 224 x 224 to N x classes logits).

    Softmax, the ``top_k`` labels and their meta category; unreadable images
    get status ``error`` and no labels.
    """
    def run(batches):
        for pdf in batches:
            out = [(path, "error", None, None) for path in pdf["path"]]
            for at, pixels in _prepared(pdf["content"], decoder, batch):
                logits = np.asarray(model(pixels), dtype="float64")
                ex = np.exp(logits - logits.max(axis=1, keepdims=True))
                prob = ex / ex.sum(axis=1, keepdims=True)
                for i, p in zip(at, prob):
                    order = np.argsort(-p, kind="stable")[:top_k]
                    out[i] = (out[i][0], "ok", [labels[j] for j in order], [float(p[j]) for j in order])
            yield pd.DataFrame(out, columns=["path", "status", "top_labels", "top_scores"])

    classified = stored.select("path", "content").mapInPandas(run, CLASSIFY_SCHEMA)
    return classified.withColumn("meta_category", meta_category(F.get("top_labels", F.lit(0))))


def embed_images(stored: DataFrame, network, decoder: Decoder = decode_bmp, batch: int = 32) -> DataFrame:
    """Feature vector per readable image from ``network`` (N x 3 x 224 x 224 to N x D); keyed by path."""
    def run(batches):
        for pdf in batches:
            for at, pixels in _prepared(pdf["content"], decoder, batch):
                found = pdf.iloc[at][["post_id", "path"]]
                yield found.assign(embedding=list(np.asarray(network(pixels), dtype="float32")))

    return stored.select("post_id", "path", "content").mapInPandas(
        run, "post_id string, path string, embedding array<float>")


# Labels of the built-in colour model, one per prototype colour.
COLOUR_LABELS = ["red fruit", "green forest", "blue ocean", "white snow", "black laptop", "yellow taxi",
                 "brown dog", "grey building"]
_PROTOTYPES = np.array([[0.8, 0.1, 0.1], [0.1, 0.6, 0.1], [0.1, 0.2, 0.8], [0.95, 0.95, 0.95], [0.05, 0.05, 0.05],
                        [0.9, 0.8, 0.1], [0.5, 0.3, 0.1], [0.5, 0.5, 0.5]], dtype="float64")


def colour_model(batch: np.ndarray) -> np.ndarray:
    """Built-in stand-in classifier: logits by closeness of the mean colour to eight prototypes."""
    mean = np.array(NORM_MEAN)[None, :]
    std = np.array(NORM_STD)[None, :]
    rgb = batch.mean(axis=(2, 3)) * std + mean
    dist = ((rgb[:, None, :] - _PROTOTYPES[None, :, :]) ** 2).sum(axis=2)
    return -10.0 * dist


def colour_histogram_network(batch: np.ndarray, bins: int = 8) -> np.ndarray:
    """Built-in stand-in feature extractor: per-channel colour histograms (3 x ``bins`` values)."""
    mean = np.array(NORM_MEAN)[None, :, None, None]
    std = np.array(NORM_STD)[None, :, None, None]
    rgb = np.clip(batch * std + mean, 0.0, 1.0)
    feats = []
    for img in rgb:
        hist = [np.histogram(img[c], bins=bins, range=(0.0, 1.0))[0] / img[c].size for c in range(3)]
        feats.append(np.concatenate(hist))
    return np.asarray(feats, dtype="float32")
