"""A hospitalization risk model over case records (Spark ML logistic regression).

Training rows are cases whose hospitalization answer is exactly ``Yes`` (1) or
``No`` (0); features are sex, age group, race and ethnicity and underlying
conditions, with NULL as a value of its own.  Rows are first collapsed to one
weighted row per (profile, label) with partial aggregation, so the optimiser
sees a few thousand weighted rows however many cases there are.  The features
are the four one-hot encoded attributes plus the one-hot encoded full profile,
so the model can fit every profile's own rate while sharing strength across
profiles through the main effects.  The fitted pipeline is saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.session import new_work_dir
from epiload.sources.tables import read_raw

FEATURES = ["sex", "age_group", "race_and_ethnicity", "medcond_yn"]
NULL_VALUE = "\u0000null"
MIN_ROWS = 500


def training_profiles(cases: DataFrame) -> DataFrame:
    """One weighted row per feature profile and label."""
    labelled = cases.where(F.col("hosp_yn").isin("Yes", "No")).select(
        *[F.coalesce(F.col(c), F.lit(NULL_VALUE)).alias(c) for c in FEATURES],
        F.when(F.col("hosp_yn") == "Yes", 1.0).otherwise(0.0).alias("label"),
    )
    return labelled.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumn(
        "profile", F.concat_ws("\u0001", *FEATURES)
    )


def risk_pipeline() -> Pipeline:
    cols = FEATURES + ["profile"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1e-6, maxIter=50, tol=1e-6)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def hospitalization_risk_by_profile(spark: SparkSession, raw_root: str, model_dir: str | None = None) -> DataFrame:
    """Predicted hospitalization probability for every profile with at least 500 training rows."""
    train = training_profiles(read_raw(spark, raw_root, "case_reports")).cache()
    model = risk_pipeline().fit(train)
    path = model_dir or new_work_dir(spark, "hospitalization_model")
    model.write().overwrite().save(path)
    saved = PipelineModel.load(path)
    profiles = train.groupBy(*FEATURES, "profile").agg(F.sum("weight").cast("bigint").alias("rows")).where(
        F.col("rows") >= MIN_ROWS
    )
    scored = saved.transform(profiles.withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    out = scored.select(
        *[F.when(F.col(c) != NULL_VALUE, F.col(c)).alias(c) for c in FEATURES],
        "rows",
        vector_to_array("probability")[1].alias("probability"),
    )
    return out
