"""Join rows with the state that a changing record had at their own moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedlake.functions.time import utc_date


def state_at(moments: DataFrame, changes: DataFrame, key: str, at: str, changed: str, newest: list[Column]) -> DataFrame:
    """``moments`` with ``state``: the newest of the ``changes`` with its ``key``, up to and including its time ``at``.

    ``changed`` is the changes' time; of several at one time the greatest by ``newest`` counts. Rows
    without key or time, and those before any change, get a NULL ``state``. A key's time is cut into
    days, each starting from the state carried over into it, so that a busy key is spread over tasks.
    """
    no_state = F.lit(None).cast(changes.select(F.struct("*").alias("s")).schema["s"].dataType)
    no_moment = F.lit(None).cast(moments.select(F.struct("*").alias("m")).schema["m"].dataType)
    order = F.struct(F.col(changed), *newest)
    asked = F.col(key).isNotNull() & F.col(at).isNotNull()
    questions = moments.where(asked).select(
        F.col(key).alias("key"), F.col(at).alias("at"), F.lit(1).alias("asks"), F.struct("*").alias("moment"),
        no_state.alias("state"), F.lit(None).cast(changes.select(order.alias("o")).schema["o"].dataType).alias("place"),
    )
    answers = changes.where(F.col(key).isNotNull() & F.col(changed).isNotNull()).select(
        F.col(key).alias("key"), F.col(changed).alias("at"), F.lit(0).alias("asks"), no_moment.alias("moment"),
        F.struct("*").alias("state"), order.alias("place"),
    )
    day = utc_date(F.col("at"))
    events = questions.unionAll(answers).withColumn("day", day)

    days = events.groupBy("key", "day").agg(F.max_by("state", "place").alias("last"))
    earlier = W.partitionBy("key").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    carried = days.select("key", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = W.partitionBy("key", "day").orderBy("at", "asks", "place").rowsBetween(W.unboundedPreceding, 0)
    inside = events.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("asks = 1")
    known = inside.join(carried, ["key", "day"]).select("moment.*", F.coalesce("state", "carried").alias("state"))
    return known.unionAll(moments.where(~asked).select("*", no_state.alias("state")))
