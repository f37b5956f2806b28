"""Past and present states of reviews, from their loads and their change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.corpus import valid_changes, valid_label


def review_history(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Each state of a review with the period it held: ``valid_from`` up to, not including, ``valid_to``.

    The state at a moment is what ``apply_changes`` gives for the rows landed
    and the changes made until then.  Loads or changes at the same moment
    give one state, and events that alter nothing start no new period.
    ``valid_to`` is null while the state lasts.
    """
    loads = reviews.select("review_id", F.col("loaded_at").alias("at"),
                           F.struct("movie_id", "sentiment", "review").alias("load"))
    changes = valid_changes(updates).select("review_id", F.col("changed_at").alias("at"),
                                            F.struct("update_id", "op", "sentiment", "review").alias("change"))
    events = loads.unionByName(changes, allowMissingColumns=True).groupBy("review_id", "at").agg(
        F.max("load").alias("load"), F.max("change").alias("change"))

    order = Window.partitionBy("review_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select("review_id", "at", F.last("load", ignorenulls=True).over(so_far).alias("load"),
                          F.last("change", ignorenulls=True).over(so_far).alias("change"))
    curated = F.coalesce(valid_label(F.col("load.sentiment")), F.lit(False))
    movie = F.when(curated, F.col("load.movie_id")).alias("movie_id")
    state = (F.when(F.col("change.op") == "upsert", F.struct(movie, "change.sentiment", "change.review"))
             .when(F.col("change").isNull() & curated, F.struct(movie, "load.sentiment", "load.review")))
    states = known.select("review_id", "at", state.alias("state"))
    turns = states.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return turns.withColumn("valid_to", F.lead("at").over(order)).where("state is not null").select(
        "review_id", "state.movie_id", "state.sentiment", "state.review", F.col("at").alias("valid_from"), "valid_to")
