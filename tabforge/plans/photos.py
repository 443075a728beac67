"""Photos: file listing, labels from folders and file names, class
vocabulary and one-hot vectors, image tensors, pooled feature maps and a
softmax classifier over them.

``photos`` holds one row per image file as an image source reads it (path,
size, channel count and raw pixel bytes in blue-green-red(-alpha) order);
``photo_features`` holds a stored 4 x 4 x 8 feature map per path from an
upstream image model. Undecodable files have height -1.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.shipping import ship_by_value

from tabforge.functions.arrays import argmax_index, channel_means, one_hot
from tabforge.functions.text import file_extension, file_name, label_from_filename
from tabforge.operators.inference import class_name, class_probabilities, load_onnx_model, onnx_scores
from tabforge.operators.metrics import smoothed_cross_entropy_expr
from tabforge.operators.models import model_exists, model_path
from tabforge.plans.common import load

ship_by_value(__name__)

# Side of the square tensors fed to an image model.
TENSOR_SIDE = 224
# Stored feature maps: positions (4 x 4) and channels, channel last.
MAP_POSITIONS = 16
MAP_CHANNELS = 8
LABELLED_SPLITS = ["train", "valid"]
# Label smoothing of the reported cross entropy.
SMOOTHING = 0.1


def photos(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, folder, "photos", columns)


def _folder_part(path: F.Column, index: int) -> F.Column:
    """Path component ``index`` (1-based)."""
    return F.substring_index(F.substring_index(path, "/", index), "/", -1)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Folder, file name, extension and size of every image file."""
    p = photos(spark, folder, ["path", "data"])
    path = F.col("path")
    has_folder = F.instr(path, "/") > 0
    return p.select(
        "path",
        F.when(has_folder, F.substring_index(path, "/", 1)).alias("top_folder"),
        F.when(has_folder, F.substring_index(F.substring_index(path, "/", -2), "/", 1)).alias("parent_folder"),
        file_name(path).alias("file_name"),
        file_extension(path).alias("extension"),
        F.octet_length("data").cast("long").alias("bytes"))


FILE_MANIFEST_SQL = """
WITH f AS (SELECT path, data, regexp_extract(path, '[^/]*$') AS file_name FROM photos)
SELECT path,
       CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) END AS top_folder,
       CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '([^/]*)/[^/]*$', 1) END AS parent_folder,
       file_name,
       CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '[^.]*$')) ELSE '' END AS extension,
       octet_length(data)::BIGINT AS bytes
FROM f
"""


def labelled(df: DataFrame) -> DataFrame:
    """Decodable images under a labelled split, labelled by their parent folder."""
    rows = df.where(F.col("split").isin(*LABELLED_SPLITS) & (F.col("height") != -1))
    return rows.withColumn("label", _folder_part(F.col("path"), 2))


def labelled_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable training and validation images with their folder label."""
    p = photos(spark, folder, ["path", "split", "height", "width", "n_channels"])
    return labelled(p).select("path", "split", "label", "height", "width", "n_channels")


_LABELLED_SQL = """labelled AS (
  SELECT path, split, split_part(path, '/', 2) AS label, height, width, n_channels FROM photos
  WHERE split IN ('train', 'valid') AND height <> -1)"""

LABELLED_IMAGES_SQL = f"WITH {_LABELLED_SQL}\nSELECT * FROM labelled"


def photo_labels_from_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """Class label from the file name alone: extension and every '_digits' run removed."""
    p = photos(spark, folder, ["path"]).withColumn("file_name", file_name(F.col("path")))
    return p.select("path", "file_name", label_from_filename(F.col("file_name")).alias("label"))


PHOTO_LABELS_FROM_FILENAMES_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM photos)
SELECT path, file_name, regexp_replace(regexp_replace(file_name, '\\.[^.]*$', ''), '_[0-9]+', '', 'g') AS label FROM f
"""


def class_vocabulary(images: DataFrame) -> DataFrame:
    """Sorted distinct labels numbered from 0. One row per class; the window
    runs over that small table only."""
    labels = images.select("label").where(F.col("label").isNotNull()).distinct()
    return labels.withColumn("class_index", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


def photo_class_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot class vector of every labelled photo over the shared vocabulary."""
    images = labelled(photos(spark, folder, ["path", "split", "height"]))
    vocab = class_vocabulary(images)
    # One row per class: the vocabulary size is a small number for the driver.
    k = vocab.count()
    coded = images.join(vocab, "label")
    return coded.select("path", "label", "class_index", one_hot(F.col("class_index"), F.lit(k)).alias("one_hot"))


PHOTO_CLASS_ONE_HOT_SQL = f"""
WITH {_LABELLED_SQL},
v AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS idx FROM (SELECT DISTINCT label FROM labelled)),
k AS (SELECT count(*) AS k FROM v)
SELECT l.path, l.label, v.idx::INTEGER AS class_index,
       list_transform(range(k.k), lambda i: CASE WHEN i = v.idx THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM labelled l JOIN v ON l.label = v.label CROSS JOIN k
"""


def pooled(df: DataFrame) -> DataFrame:
    """Add ``pooled``: the mean of each channel over the map's positions."""
    return df.withColumn("pooled", channel_means(F.col("feature_map"), MAP_POSITIONS, MAP_CHANNELS))


def feature_map_pooling(spark: SparkSession, folder: str) -> DataFrame:
    """Average-pool each stored feature map to one value per channel."""
    return pooled(load(spark, folder, "photo_features", ["path", "feature_map"])).select("path", "pooled")


FEATURE_MAP_POOLING_SQL = """
SELECT path, list_transform(range(8), lambda c: list_avg(list_transform(range(16), lambda p: feature_map[p * 8 + c + 1]::DOUBLE)))
       AS pooled
FROM photo_features
"""


# --- image tensors -----------------------------------------------------------

#: Tensors held in memory together, whatever the size of Spark's batches.
IMAGES_AT_ONCE = 64


def sample_tensors(data, heights, widths, channels, side: int = TENSOR_SIDE) -> np.ndarray:
    """Stored pixels of some images as float32 RGB tensors in [0, 1], nearest-neighbour sampled."""
    block = np.empty((len(data), side, side, 3), dtype=np.float32)
    for i, pixels in enumerate(data):
        h, w, nc = int(heights[i]), int(widths[i]), int(channels[i])
        img = np.frombuffer(pixels, dtype=np.uint8).reshape(h, w, nc)
        sample = img[(np.arange(side) * h) // side][:, (np.arange(side) * w) // side]
        # Stored channel order is blue-green-red(-alpha); grey is repeated.
        block[i] = sample[:, :, [2, 1, 0]] if nc >= 3 else sample[:, :, :1]
    block /= np.float32(255.0)
    return block


def _tensor_batches(side: int):
    """Arrow batches of decoded images to batches of flat RGB tensors.

    Up to ``IMAGES_AT_ONCE`` images share one float32 block, and the output list
    column is built over that block without copying it.
    """
    width = side * side * 3

    def convert(batches):
        for batch in (whole.slice(at, IMAGES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, IMAGES_AT_ONCE)):
            sizes = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("height", "width", "n_channels")]
            block = sample_tensors(batch.column("data").to_pylist(), *sizes, side)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int64) * width, type=pa.int64())
            pixels = pa.LargeListArray.from_arrays(offsets, pa.array(block.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("path"), pixels.cast(pa.list_(pa.float32()))],
                                             names=["path", "pixels"])
    return convert


def to_tensors(df: DataFrame, side: int = TENSOR_SIDE) -> DataFrame:
    """Decoded pixels to ``side`` x ``side`` RGB tensors in [0, 1], nearest-neighbour sampled.

    Runs per Arrow batch in NumPy, some images at a time; each output row is
    ``side*side*3`` floats.
    """
    rows = df.where(F.col("height") != -1).select("path", "data", "height", "width", "n_channels")
    return rows.mapInArrow(_tensor_batches(side), "path string, pixels array<float>")


def image_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable photo as a 224 x 224 RGB tensor scaled to [0, 1]."""
    return to_tensors(photos(spark, folder, ["path", "data", "height", "width", "n_channels"]))


# --- classifier ----------------------------------------------------------------

def classifier_inputs(spark: SparkSession, folder: str, splits: list[str] | None = None) -> DataFrame:
    """Decodable images (optionally of some splits) with their pooled feature vector."""
    p = photos(spark, folder, ["path", "split", "height"]).where(F.col("height") != -1)
    if splits:
        p = p.where(F.col("split").isin(*splits))
    p = p.withColumn("label", F.when(F.col("split").isin(*LABELLED_SPLITS), _folder_part(F.col("path"), 2)))
    feats = pooled(load(spark, folder, "photo_features", ["path", "feature_map"]))
    return p.join(feats.select("path", "pooled"), "path").withColumn("raw", array_to_vector("pooled"))


def _classifier_dir(spark: SparkSession, folder: str) -> str:
    return model_path(spark, "photo_classifier", folder)


def train_classifier(spark: SparkSession, folder: str) -> str:
    """Fit the softmax head on training images and save it with its class vocabulary."""
    base = _classifier_dir(spark, folder)
    rows = classifier_inputs(spark, folder, LABELLED_SPLITS)
    vocab = class_vocabulary(rows)
    train = rows.where(F.col("split") == "train").join(vocab, "label").withColumn(
        "class_index", F.col("class_index").cast("double"))
    pipe = Pipeline(stages=[
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="class_index", family="multinomial",
                           maxIter=200, regParam=1e-4),
    ])
    model = pipe.fit(train)
    model.write().overwrite().save(posixpath.join(base, "model"))
    vocab.write.mode("overwrite").parquet(posixpath.join(base, "classes"))
    return base


def load_classifier(spark: SparkSession, folder: str, fit_if_missing: bool = True) -> tuple[PipelineModel, DataFrame]:
    """The saved head and its class vocabulary (fitted first when absent)."""
    base = _classifier_dir(spark, folder)
    if not model_exists(spark, posixpath.join(base, "model")):
        if not fit_if_missing:
            raise FileNotFoundError(base)
        train_classifier(spark, folder)
    return PipelineModel.load(posixpath.join(base, "model")), spark.read.parquet(posixpath.join(base, "classes"))


def _scored(model: PipelineModel, vocab: DataFrame, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows).withColumn("__p", vector_to_array("probability"))
    best = scored.withColumn("__best", argmax_index(F.col("__p")))
    names = vocab.select(F.col("class_index").alias("__best"), F.col("label").alias("predicted"))
    # One row per class: adaptive execution broadcasts it.
    return best.join(names, "__best").withColumn("probability", F.array_max("__p").cast("double"))


def photo_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validation images with their predicted class and its probability."""
    base = train_classifier(spark, folder)
    model = PipelineModel.load(posixpath.join(base, "model"))
    vocab = spark.read.parquet(posixpath.join(base, "classes"))
    valid = classifier_inputs(spark, folder, ["valid"])
    return _scored(model, vocab, valid).select("path", "label", "predicted", "probability")


def photo_classifier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation accuracy and label-smoothed cross entropy of the saved head."""
    model, vocab = load_classifier(spark, folder)
    valid = classifier_inputs(spark, folder, ["valid"]).join(vocab.select("label", F.col("class_index").alias("__y")),
                                                             "label", "left")
    k = vocab.count()
    scored = _scored(model, vocab, valid)
    ce = smoothed_cross_entropy_expr(F.col("__y"), F.col("__p"), k, SMOOTHING)
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
                      F.avg(ce).alias("smoothed_cross_entropy"))


def photo_softmax_head(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every class for every decodable labelled photo."""
    model, vocab = load_classifier(spark, folder)
    rows = classifier_inputs(spark, folder, LABELLED_SPLITS)
    probs = model.transform(rows).select("path", F.posexplode(vector_to_array("probability")).alias("i", "p"))
    names = vocab.select(F.col("class_index").alias("i"), F.col("label").alias("class_name"))
    return probs.join(names, "i").select("path", "class_name", F.col("p").cast("double").alias("probability"))


def photo_inference_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every unlabelled sample image from the saved head and its vocabulary."""
    model, vocab = load_classifier(spark, folder)
    samples = classifier_inputs(spark, folder, ["samples"])
    return _scored(model, vocab, samples).select("path", "predicted", "probability")


def photo_given_model_job(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Class and class probabilities of every decodable photo from the saved model in the folder ``model``.

    The model takes the tensors of :func:`image_tensors` and gives one score per class.
    Tensors are made where the model runs, ``IMAGES_AT_ONCE`` at a time.
    """
    content, classes = load_onnx_model(spark, model)
    score = onnx_scores(content, lambda data, height, width, n_channels: sample_tensors(data, height, width, n_channels),
                        IMAGES_AT_ONCE)
    rows = photos(spark, folder, ["path", "data", "height", "width", "n_channels"]).where(F.col("height") != -1)
    scored = rows.select("path", score("data", "height", "width", "n_channels").alias("scores"))
    named = scored.select("path", class_name(F.col("scores"), classes).alias("predicted"),
                          class_probabilities(F.col("scores")).alias("probabilities"))
    return named.select("path", "predicted", F.array_max("probabilities").alias("probability"), "probabilities")
