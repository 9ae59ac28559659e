"""Image-side data jobs: annotation label export, detection roll-up and
classifier metrics. Image decoding and model training are outside Spark; these
jobs prepare and summarise their tabular inputs and outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplake.plans.reports import advice_for
from croplake.sources.tables import Tables

ANNOTATION_SCHEMA = ("split string, image_id string, width int, height int,"
                     " objects array<struct<name:string,xmin:double,ymin:double,xmax:double,ymax:double>>")
BOX_SCHEMA = ("image_id string, class_id int, confidence double, x1 double, y1 double, x2 double, y2 double,"
              " width int, height int")


#: Classes of the pest images, numbered from 0.
PEST_CLASSES = 102


def stored_images(spark: SparkSession, root: str) -> DataFrame:
    """The images table with one row per image; of rows that share an id the smallest stays, rows without one go."""
    images = Tables(spark, root).images.where("image_id IS NOT NULL")
    rest = [c for c in images.columns if c != "image_id"]
    return images.groupBy("image_id").agg(F.min(F.struct(*rest)).alias("_row")).select("image_id", "_row.*")


# ---------------------------------------------------------- annotations

def class_index(annotations: DataFrame) -> DataFrame:
    """Sorted distinct object names -> 0-based class ids (one row per name)."""
    names = annotations.select(F.explode("objects.name").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.withColumn("class_id", (F.dense_rank().over(Window.orderBy("name")) - 1).cast("int"))


def numbered_classes(annotations: DataFrame, count: int = PEST_CLASSES) -> DataFrame:
    """Object names that are class numbers -> class ids. ``count`` itself means the last class, from lists
    that start at 1; other names have no class."""
    names = annotations.select(F.explode("objects.name").alias("name")).where(F.col("name").isNotNull()).distinct()
    number = F.trim("name").try_cast("int")
    return names.select("name", F.when(number == count, count - 1).otherwise(number).alias("class_id")).where(
        F.col("class_id").between(0, count - 1))


def clean_boxes(annotations: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per object: corners clipped to the image, normalised centre/size,
    ``kept`` false for empty boxes, images without a size or names without a class id.
    A missing corner counts as 0."""
    objs = annotations.select("split", "image_id", "width", "height",
                              F.posexplode_outer("objects").alias("pos", "o"))
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    x1 = F.least(F.greatest(F.col("o.xmin"), F.lit(0.0)), w)
    x2 = F.least(F.greatest(F.col("o.xmax"), F.lit(0.0)), w)
    y1 = F.least(F.greatest(F.col("o.ymin"), F.lit(0.0)), h)
    y2 = F.least(F.greatest(F.col("o.ymax"), F.lit(0.0)), h)
    b = objs.select("split", "image_id", "pos", F.col("o.name").alias("name"),
                    x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"), "width", "height")
    b = b.join(classes, "name", "left")
    valid = (F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")) & (F.col("width") > 0) \
        & (F.col("height") > 0) & F.col("class_id").isNotNull()
    return b.select("split", "image_id", "pos", "class_id",
                    F.try_divide((F.col("x1") + F.col("x2")) / 2, "width").alias("cx"),
                    F.try_divide((F.col("y1") + F.col("y2")) / 2, "height").alias("cy"),
                    F.try_divide(F.col("x2") - F.col("x1"), "width").alias("bw"),
                    F.try_divide(F.col("y2") - F.col("y1"), "height").alias("bh"),
                    F.coalesce(valid, F.lit(False)).alias("kept"))


def label_files(annotations: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Per image: label lines 'class cx cy w h' (six decimals), boxes kept and skipped.

    Classes are numbered in the order of their names unless ``classes`` gives (name, class_id)."""
    boxes = clean_boxes(annotations, classes or class_index(annotations))
    line = F.format_string("%d %.6f %.6f %.6f %.6f", "class_id", "cx", "cy", "bw", "bh")
    per_image = boxes.groupBy("split", "image_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("kept"), F.struct("pos", line.alias("l"))))),
                                 lambda s: s["l"]), "\n").alias("label_text"),
        F.count_if(F.col("kept")).alias("boxes"),
        F.count_if(~F.col("kept") & F.col("pos").isNotNull()).alias("skipped"))
    return per_image


def split_counts(labels: DataFrame) -> DataFrame:
    """Images, boxes and skipped boxes per split."""
    return labels.groupBy("split").agg(F.count(F.lit(1)).alias("images"), F.sum("boxes").alias("boxes"),
                                       F.sum("skipped").alias("skipped"))


def annotation_label_export(spark: SparkSession, root: str) -> DataFrame:
    """Label lines of each annotated image, with the counts of its split."""
    images = stored_images(spark, root)
    labels = label_files(images, numbered_classes(images))
    counts = split_counts(labels).withColumnsRenamed({"boxes": "split_boxes", "skipped": "split_skipped"})
    return labels.join(counts.withColumnRenamed("split", "_split"), F.col("split").eqNullSafe(F.col("_split"))).drop("_split")


# ------------------------------------------------------------ detections

NOTHING_FOUND = "图像中没有发现病虫害"
NOTHING_FOUND_ADVICE = "请在光线充足时近距离重拍一张；若田间仍有异常，请现场查看。"


def rollup_detections(images: DataFrame, boxes: DataFrame, class_names: DataFrame) -> DataFrame:
    """Per image: best box by confidence, its area share, severity (重 >= 0.18,
    中 >= 0.07, else 轻), review flag (confidence < 0.72 or 重), advice; an image
    without boxes gets the fixed nothing-found row."""
    size = F.col("width").cast("double") * F.col("height")
    # Without a size or with swapped corners no share is known, which counts as none.
    area = F.when((size > 0) & (F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")),
                  (F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1")) / size).otherwise(F.lit(0.0))
    best = (boxes.withColumn("share", area)
            .groupBy("image_id")
            .agg(F.max_by(F.struct("class_id", "confidence", "share"), F.struct("confidence", F.negative("class_id")))
                 .alias("b"), F.count(F.lit(1)).alias("detections")))
    j = images.select("image_id").join(best, "image_id", "left").join(
        class_names.withColumnRenamed("class_id", "_cid"), F.col("b.class_id") == F.col("_cid"), "left")
    share = F.col("b.share")
    severity = F.when(share >= 0.18, F.lit("重")).when(share >= 0.07, F.lit("中")).otherwise(F.lit("轻"))
    conf = F.round(F.col("b.confidence"), 3)
    found = F.col("b").isNotNull()
    return j.select(
        "image_id",
        F.when(found, F.col("name")).otherwise(F.lit(NOTHING_FOUND)).alias("disease_name"),
        F.when(found, conf).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(found, severity).otherwise(F.lit("轻")).alias("severity"),
        F.when(found, F.round(share, 4)).alias("area_share"),
        F.when(found, (conf < 0.72) | (severity == "重")).otherwise(F.lit(True)).alias("need_review"),
        F.when(found, advice_for(F.col("name"))).otherwise(F.lit(NOTHING_FOUND_ADVICE)).alias("suggestion"),
        F.coalesce("detections", F.lit(0).cast("bigint")).alias("detections"))


def detections_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The finding of each stored image. Boxes of classes beyond PEST_CLASSES are no detections;
    without a list of names a class is named by its number."""
    images = stored_images(spark, root)
    boxes = images.select("image_id", "width", "height", F.inline("boxes")).where(F.col("class_id").between(0, PEST_CLASSES - 1))
    boxes = boxes.withColumnsRenamed({"xmin": "x1", "ymin": "y1", "xmax": "x2", "ymax": "y2"})
    names = spark.range(PEST_CLASSES).select(F.col("id").cast("int").alias("class_id"), F.format_string("害虫类别%d", "id").alias("name"))
    return rollup_detections(images, boxes, names)


# --------------------------------------------------- classifier metrics

def classification_metrics(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, macro precision / recall / F1 over every class seen, and the
    confusion matrix as (label, prediction, count) entries; one row."""
    cm = pairs.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))
    tp = cm.filter(F.col("label") == F.col("prediction")).select(F.col("label").alias("cls"), F.col("n").alias("tp"))
    actual = cm.groupBy(F.col("label").alias("cls")).agg(F.sum("n").alias("actual"))
    predicted = cm.groupBy(F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    per = (actual.join(predicted, "cls", "full_outer").join(tp, "cls", "left")
           .select("cls", F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("actual", F.lit(0)).alias("actual"),
                   F.coalesce("predicted", F.lit(0)).alias("predicted")))
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(F.lit(0.0))
    per = per.withColumns({"p": prec, "r": rec})
    per = per.withColumn("f1", F.when(F.col("p") + F.col("r") > 0,
                                      2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(F.lit(0.0)))
    matrix = cm.agg(F.array_sort(F.collect_list(F.struct("label", "prediction", F.col("n").alias("count"))))).scalar()
    return per.agg(
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        F.avg("p").alias("macro_precision"), F.avg("r").alias("macro_recall"), F.avg("f1").alias("macro_f1"),
        F.count(F.lit(1)).alias("classes"),
    ).select("*", matrix.alias("confusion_matrix"))


def disease_classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """How well the leaf-disease classifier does on the labelled images that it has classified."""
    known = stored_images(spark, root).where("true_label IS NOT NULL AND predicted_label IS NOT NULL")
    return classification_metrics(known, "true_label", "predicted_label")


def class_counts(annotations: DataFrame) -> DataFrame:
    """Kept boxes per split and class (0-based id and name)."""
    classes = class_index(annotations)
    boxes = clean_boxes(annotations, classes).filter("kept")
    return (boxes.groupBy("split", "class_id").agg(F.count(F.lit(1)).alias("boxes"))
            .join(classes, "class_id").select("split", "class_id", "name", "boxes"))
