"""Categorical encodings, logistic regression and its evaluation.

Encoders are Spark ML stages fitted once into a ``PipelineModel`` that can
be applied to any frame of the same shape.  The area under the ROC curve is
computed with DataFrame operations that never gather the scores in one task:
scores are counted per distinct value and dealt to ranges of level size, and the
negatives below each score come from the two-level running total in
:mod:`mintaka.operators.scan`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintaka.operators.scan import running_totals
from mintaka.session import stored

#: Distinct scores that a task sorts, about.
SCORES_PER_RANGE = 1_000_000


def trim_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from the given string columns."""
    return df.select(*[F.trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def unknown_to_null(df: DataFrame, cols: Sequence[str], markers: Sequence[str] = ("", "?")) -> DataFrame:
    """Null out unknown markers (empty text, ``?``) in the given columns."""
    return df.select(
        *[F.when(~F.col(c).isin(list(markers)), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def category_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index of every category by falling count, ties by value; one shared null slot.

    Returns ``column_name, value, n, idx``.  Each column also gets a row with
    a null value whose ``n`` counts its nulls (possibly 0) and whose ``idx``
    is the number of distinct non-null values, the slot shared by nulls and
    values never seen.  Counting unpivots the columns and aggregates with a
    partial aggregation; the ranking window sees one row per category.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias(
            "cv"
        )
    ).select("cv.column_name", "cv.value")
    # One aggregation over the data, null values included; everything else
    # is derived from this small table of (column, value) counts.
    counts = stacked.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    rank_w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.filter(F.col("value").isNotNull()).select(
        "column_name", "value", "n", (F.row_number().over(rank_w) - 1).cast("int").alias("idx")
    )
    null_rows = counts.groupBy("column_name").agg(
        F.lit(None).cast("string").alias("value"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n"),
        F.count_if(F.col("value").isNotNull()).cast("int").alias("idx"),
    )
    return ranked.unionByName(null_rows)


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str]) -> Pipeline:
    """Index, one-hot encode and assemble: numbers first, then one block per category.

    Categories are indexed by falling frequency (ties alphabetical); nulls
    and unseen values share the extra index, which is the slot the encoder
    drops, so they encode as all zeros while every real category keeps a slot.
    """
    idx_cols = [f"{c}__idx" for c in categorical]
    vec_cols = [f"{c}__vec" for c in categorical]
    indexer = StringIndexer(
        inputCols=list(categorical), outputCols=idx_cols, handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=list(numeric) + vec_cols, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[indexer, encoder, assembler])


def fit_features(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> PipelineModel:
    """Fit the encoders on ``df`` once; the result transforms any similar frame."""
    return feature_pipeline(numeric, categorical).fit(df)


def feature_names(features: DataFrame, col: str = "features") -> list[str]:
    """Slot names of an assembled vector column, from its ML metadata."""
    attrs = features.schema[col].metadata["ml_attr"]["attrs"]
    slots = [a for group in attrs.values() for a in group]
    names = [a["name"] for a in sorted(slots, key=lambda a: a["idx"])]
    # one-hot slots are named "<column>__vec_<value>"; show them as "<column>=<value>"
    return [n.replace("__vec_", "=", 1) for n in names]


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """Two-class logistic regression with intercept and no penalty (maximum likelihood).

    The stopping rule is tighter than Spark's default (up to 200 L-BFGS
    iterations, tolerance 1e-8) so that, where a maximum-likelihood fit
    exists, the probabilities are close to it rather than to an early stop.
    """
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        family="binomial",
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=200,
        tol=1e-8,
        standardization=True,
    )
    return lr.fit(train)


def classify(model: LogisticRegressionModel | PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` of label 1 and the predicted class (1 when above 0.5)."""
    scored = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return scored.withColumn("p1", p1).select(
        *df.columns,
        F.col("p1").alias("probability"),
        F.when(F.col("p1") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def coefficients(spark: SparkSession, model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    """The fitted intercept and one coefficient per feature slot."""
    rows = [("intercept", float(model.intercept))] + [
        (n, float(c)) for n, c in zip(names, model.coefficients.toArray().tolist())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def score_ranges(per_score: DataFrame, ranges: int) -> DataFrame:
    """Add ``range``: which of so many ranges of about equal size a distinct score ``s`` falls in."""
    return stored(per_score.repartitionByRange(ranges, "s").withColumn("range", F.spark_partition_id()), "score_ranges")


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row ``n_pos, n_neg, auc``: P(score of a positive > score of a negative).

    Ties count one half (the mid-rank formula).  Labels are 1 for positive and
    anything else for negative; rows with a null score or label are ignored.
    """
    s = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("s"), (F.col(label) == 1).alias("pos")
    )
    per_score = s.groupBy("s").agg(
        F.count_if("pos").cast("double").alias("p"), F.count_if(~F.col("pos")).cast("double").alias("q")
    )
    ranged = score_ranges(per_score, s.count() // SCORES_PER_RANGE + 1)
    below = running_totals(ranged, keys=[], order=["s"], bucket="range", values=["q"], inclusive=False)
    return below.agg(
        F.sum("p").cast("bigint").alias("n_pos"),
        F.sum("q").cast("bigint").alias("n_neg"),
        F.try_divide(F.sum(F.col("p") * (F.col("q_cum") + F.col("q") / 2)), F.sum("p") * F.sum("q")).alias("auc"),
    )
