"""Annual-pass likelihood of a trip from its attributes (Spark ML logistic regression).

Features: origin and destination station, rider age band, the local
hour of day and weekday of the unplug time, duration (log and bands) and
the shape of the postal code.  Categorical values unseen in training fall
into their own bucket.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.operators.calendar import with_local_time
from dockwise.storage import write_table

CATEGORICAL = ("origin", "dest", "age", "hour", "weekday", "zip_shape", "duration_band")


def trip_features(trips: DataFrame) -> DataFrame:
    """Model inputs from the trip attributes only (never user type, code or record id)."""
    zip_code = F.trim(F.col("zip_code"))
    zip_shape = (F.when(zip_code.isNull(), "null").when(zip_code == "", "empty")
                 .when(zip_code.rlike(r"^28\d{3}$"), F.concat(F.lit("z"), zip_code))
                 .when(zip_code.rlike(r"^\d{5}$"), "other5").otherwise("text"))
    tt = F.col("travel_time")
    band = (F.when(tt.isNull(), "none").when(tt <= 0, "nonpos").when(tt < 300, "a").when(tt < 600, "b")
            .when(tt < 900, "c").when(tt < 1200, "d").when(tt < 1800, "e").when(tt < 3600, "f")
            .when(tt <= 86400, "g").otherwise("h"))
    return with_local_time(trips).select(
        "*",
        F.coalesce(F.col("idunplug_station").cast("string"), F.lit("none")).alias("origin"),
        F.coalesce(F.col("idplug_station").cast("string"), F.lit("none")).alias("dest"),
        F.coalesce(F.col("ageRange").cast("string"), F.lit("none")).alias("age"),
        F.coalesce(F.hour("local_ts").cast("string"), F.lit("none")).alias("hour"),
        F.coalesce(F.dayofweek("local_ts").cast("string"), F.lit("none")).alias("weekday"),
        zip_shape.alias("zip_shape"),
        band.alias("duration_band"),
        F.log1p(F.greatest(F.coalesce(tt, F.lit(0)), F.lit(0)).cast("double")).alias("log_duration"),
    )


def fit_classifier(train: DataFrame, label: str = "label") -> PipelineModel:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["log_duration"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=25, regParam=0.01)
    # Indexing and fitting each read the features, which take far longer to work out than to read.
    features = trip_features(train).select(label, *CATEGORICAL, "log_duration")
    return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(write_table(features, "classifier-features"))


def score(model: PipelineModel, trips: DataFrame) -> DataFrame:
    scored = model.transform(trip_features(trips))
    return scored.select("record_id", vector_to_array(F.col("probability"))[1].alias("p_annual"))
