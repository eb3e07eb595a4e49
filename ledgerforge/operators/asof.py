"""As-of join: for each key and instant, the key's last value before that instant.

Values are carried along in two steps. Within a day, questions and events of a
key are sorted together and each question takes the event before it. From day
to day only the last event of each key travels. So a key that holds a third
of all events is spread over its days, and no event meets a question that it
doesn't answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` and the ``value`` of the last event strictly before ``at``; null if there is none.

    ``asked`` has distinct (key, at); ``events`` have key, at and a non-null ``value``. Of several events at one
    instant the one with the greatest value counts.
    """
    day = F.to_date("at").alias("day")
    kind = events.schema["value"].dataType
    questions = asked.select(key, "at", day, F.lit(None).cast(kind).alias("value"), F.lit(False).alias("is_event"))
    answers = events.select(key, "at", day, "value", F.lit(True).alias("is_event"))
    # a question sorts before the events of its own instant
    so_far = Window.partitionBy(key, "day").orderBy("at", "is_event", "value").rowsBetween(Window.unboundedPreceding, -1)
    same_day = (
        questions.unionByName(answers).withColumn("same_day", F.last("value", ignorenulls=True).over(so_far))
        .where(~F.col("is_event")).select(key, "at", "day", "same_day")
    )
    last = events.select(key, day, F.struct("at", "value").alias("end"))
    none = questions.select(key, "day", F.lit(None).cast(last.schema["end"].dataType).alias("end"))
    days_before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last.unionByName(none).groupBy(key, "day").agg(F.max("end").alias("end")).select(
        key, "day", F.last("end", ignorenulls=True).over(days_before)["value"].alias("earlier")
    )
    return same_day.join(earlier, [key, "day"], "left").select(key, "at", F.coalesce("same_day", "earlier").alias("value"))
