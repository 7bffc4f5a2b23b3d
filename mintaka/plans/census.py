"""Income classification over census records.

Records are trimmed, categorical columns are indexed by frequency and
one-hot encoded, records are split 70/30 by a hash of their id (seed 100),
and a two-class logistic regression is fitted and evaluated on the held-out
side with accuracy and the area under the ROC curve.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.operators import classification as C
from mintaka.operators.frames import keyed_split
from mintaka.session import new_run_dir, tune
from mintaka.sources.csv import read_plain_csv
from mintaka.sources.tables import read_table


NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
CATEGORICAL = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)
STRINGS = CATEGORICAL + ("income",)
POSITIVE = ">50K"
SEED = 100
WEIGHTS = (0.7, 0.3)


def raw(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return read_table(spark, root, "census_records")


def trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Records with trimmed strings; ``?`` stays an ordinary value."""
    return C.trim_strings(raw(spark, root), STRINGS)


#: Fields of the headerless census file, in its order.
FILE_FIELDS = (
    "age int, workclass string, fnlwgt int, education string, education_num int, marital_status string, "
    "occupation string, relationship string, race string, sex string, capital_gain int, capital_loss int, "
    "hours_per_week int, native_country string, income string"
)


def load_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records of headerless census files, typed and named.

    Strings lose spaces around them, and one that is then empty is null; ``?``
    stays an ordinary value.
    """
    records = C.trim_strings(read_plain_csv(spark, path, FILE_FIELDS, header=False), STRINGS)
    return records.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in STRINGS})


def census_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed records with empty and ``?`` values as nulls."""
    return C.unknown_to_null(trimmed(spark, root), STRINGS)


def census_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Category-to-index tables of every string column."""
    return C.category_index(trimmed(spark, root), STRINGS)


def census_split(spark: SparkSession, root: str) -> DataFrame:
    """Stable 70/30 train/test side of every record."""
    side = keyed_split("record_id", SEED, WEIGHTS)
    return raw(spark, root).select(
        "record_id", F.when(side == 0, F.lit("train")).otherwise(F.lit("test")).alias("side")
    )


def usable(df: DataFrame) -> DataFrame:
    """Records with every numeric feature and the label present."""
    out = df
    for c in NUMERIC + ("income",):
        out = out.filter(F.col(c).isNotNull())
    return out.select(
        "record_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *CATEGORICAL,
        F.when(F.col("income") == POSITIVE, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def encoded(spark: SparkSession, root: str):
    """Usable records with their feature vector, and the fitted encoder model.

    The encoders are fitted once, on all records, and reused for every frame.
    """
    records = trimmed(spark, root)
    typed = records.select(
        "record_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC], *CATEGORICAL, "income"
    )
    model = C.fit_features(typed, NUMERIC, CATEGORICAL)
    return model.transform(usable(records)), model


def census_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One feature vector and label per usable record."""
    feats, _ = encoded(spark, root)
    return feats.select("record_id", vector_to_array("features").alias("features"), "label")


def _fit_and_score(spark: SparkSession, root: str):
    feats, _ = encoded(spark, root)
    side = keyed_split("record_id", SEED, WEIGHTS)
    tagged = feats.withColumn("__side", side)
    train = tagged.filter(F.col("__side") == 0).select("record_id", "features", "label")
    test = tagged.filter(F.col("__side") == 1).select("record_id", "features", "label")
    model = C.fit_logistic(train)
    return model, C.classify(model, test), feats


def census_income_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out records with the fitted probability of high income and the class.

    They are written to ``scores`` in a new folder under the session's shared
    folder; ``metrics`` beside them holds their number, accuracy and ROC AUC.
    """
    out = new_run_dir(spark, "census_income_classifier")
    _, scored, _ = _fit_and_score(spark, root)
    scored.select("record_id", "label", "probability", "prediction").write.parquet(f"{out}/scores")
    saved = spark.read.parquet(f"{out}/scores")
    accuracy = C.accuracy(saved, "label", "prediction")
    auc = C.roc_auc(saved, "label", "probability")
    metrics = accuracy.crossJoin(auc).select((F.col("n_pos") + F.col("n_neg")).alias("n_test"), "accuracy", "auc")
    metrics.coalesce(1).write.parquet(f"{out}/metrics")
    return saved


def census_saved_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every record with complete numbers, scored by a saved model of all labelled records.

    Encoders and regression are saved as one pipeline in a new folder under
    the session's shared folder, and the scores come from what is loaded again.
    """
    path = new_run_dir(spark, "census_model")
    feats, encoders = encoded(spark, root)
    PipelineModel([*encoders.stages, C.fit_logistic(feats.select("features", "label"))]).save(path)
    records = trimmed(spark, root).dropna(subset=list(NUMERIC)).select("record_id", *NUMERIC, *CATEGORICAL)
    return C.classify(PipelineModel.load(path), records).select("record_id", "probability", "prediction")


def census_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficient per feature slot of the fitted classifier."""
    model, _, feats = _fit_and_score(spark, root)
    return C.coefficients(spark, model, C.feature_names(feats))


def census_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and ROC AUC (of the probability and of the hard class) on the test side."""
    _, scored, _ = _fit_and_score(spark, root)
    scored = scored.persist()
    try:
        acc = scored.agg(
            F.count("*").alias("n_test"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        )
        auc = C.roc_auc(scored, "label", "probability").select("auc")
        auc_hard = C.roc_auc(scored, "label", "prediction").select(F.col("auc").alias("auc_hard"))
        metrics = acc.crossJoin(auc).crossJoin(auc_hard)
        row = metrics.first()
    finally:
        scored.unpersist()
    # The scored rows are used three times, so they are held once while the
    # one-row result is computed and then released.
    return spark.createDataFrame([row], metrics.schema)


def census_rule_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of years of education as a score for the high-income label."""
    recs = trimmed(spark, root).filter(F.col("education_num").isNotNull() & F.col("income").isNotNull())
    labelled = recs.select(
        "education_num", F.when(F.col("income") == POSITIVE, F.lit(1)).otherwise(F.lit(0)).alias("label")
    )
    return C.roc_auc(labelled, "label", "education_num")


# Equivalent SQL (DuckDB dialect).

_TRIM = ", ".join(f"trim({c}) AS {c}" for c in STRINGS)

CENSUS_CLEAN_SQL = f"""
WITH t AS (SELECT * REPLACE ({_TRIM}) FROM census_records)
SELECT * REPLACE ({", ".join(f"CASE WHEN {c} IN ('', '?') THEN NULL ELSE {c} END AS {c}" for c in STRINGS)})
FROM t
"""

CENSUS_CATEGORY_INDEX_SQL = f"""
WITH t AS (SELECT * REPLACE ({_TRIM}) FROM census_records),
s AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM t" for c in STRINGS)}),
c AS (SELECT column_name, value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT column_name, value, n,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
      FROM c),
z AS (SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n FROM s GROUP BY column_name)
SELECT * FROM r
UNION ALL
SELECT z.column_name, NULL AS value, z.n, CAST((SELECT count(*) FROM c WHERE c.column_name = z.column_name) AS INTEGER)
FROM z
"""

CENSUS_RULE_SCORE_AUC_SQL = """
WITH r AS (SELECT education_num AS s, trim(income) = '>50K' AS pos FROM census_records
           WHERE education_num IS NOT NULL AND income IS NOT NULL),
p AS (SELECT s FROM r WHERE pos), q AS (SELECT s FROM r WHERE NOT pos)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM q) AS n_neg,
       (SELECT sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0 END) FROM p, q)
       / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) AS auc
"""
