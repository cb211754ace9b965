"""Follow a duration model's error on finished trips that are delivered late, repeatedly and corrected.

A stream scores every delivery once and keeps a narrow row of it. The report
picks each trip's current version from those rows whenever it is asked for, so a
correction replaces what it corrects in every figure.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.time import local_time
from tripwise.operators import cleaning as C
from tripwise.operators.digest import row_digest
from tripwise.plans.scoring import score_requests
from tripwise.schema import ENDPOINTS

#: Columns that differ between deliveries of one version of a trip.
DELIVERY_COLUMNS = ("delivery_no", "received_at")


def score_deliveries(model: PipelineModel, deliveries: DataFrame) -> DataFrame:
    """One row per delivery: trip_id, delivery_no, version, pickup_date, secs and prediction.

    ``version`` is a digest of the trip as delivered. The prediction is null for
    trips that the model is not meant for, by the rules of its own training.
    """
    complete = C.all_valid(deliveries, ["passenger_count", *(c for pair in ENDPOINTS for c in pair)])
    begun = local_time("pickup_datetime")
    fit = complete & C.in_range(**C.DURATION_NARROW) & C.in_range(**C.DISTANCE_RANGE) & begun.isNotNull()
    marked = deliveries.withColumns(
        {
            "version": row_digest(deliveries.drop(*DELIVERY_COLUMNS)),
            "pickup_date": F.to_date(begun),
            "secs": F.col("trip_time_in_secs").cast("double"),
            "fit": F.coalesce(fit, F.lit(False)),
        }
    )
    kept = ("trip_id", "delivery_no", "version", "pickup_date", "secs")
    scored = score_requests(model, marked, keep=(*kept, "fit"))
    return scored.select(*kept, F.when(F.col("fit"), F.col("prediction")).alias("prediction"))


def daily_errors(scored: DataFrame) -> DataFrame:
    """Error of the model per pickup date over the current version of each trip.

    ``scored`` holds rows of ``score_deliveries``. A trip's current version is the last
    delivered one that does not repeat an earlier one. Returns pickup_date,
    trips, mean_secs, mean_prediction, rmse and mae; dates without a trip that counts have no row.
    """
    outcome = ("pickup_date", "secs", "prediction")
    versions = scored.groupBy("trip_id", "version").agg(
        F.min("delivery_no").alias("delivery_no"), *[F.any_value(c).alias(c) for c in outcome]
    )
    current = versions.groupBy("trip_id").agg(F.max_by(F.struct(*outcome), "delivery_no").alias("current"))
    counted = current.select("current.*").where("prediction is not null")
    miss = F.col("prediction") - F.col("secs")
    return counted.groupBy("pickup_date").agg(
        F.count("*").alias("trips"),
        F.avg("secs").alias("mean_secs"),
        F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"),
        F.avg(F.abs(miss)).alias("mae"),
    )
