"""Every state a complaint was ever in, so that past reports can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schema


def complaint_history(deliveries: DataFrame) -> DataFrame:
    """The distinct clean rows of all deliveries with the time each was current.

    ``deliveries`` holds clean rows and the number of their ``delivery``. A delivery
    with rows for a complaint number makes these its current rows and ends its
    others. ``valid_from`` is the delivery since which a row was current,
    ``valid_to`` the one that ended it, NULL if none did. A row that comes back
    after it ended has one row per stay.
    """
    # all that follows looks at one complaint at a time, so the rows are shuffled only once
    versions = deliveries.select(*schema.COLUMNS, "delivery").repartition("CMPLNT_NUM").distinct()
    # among the deliveries that speak of a row's complaint: its own, counted back from the last, and the next one
    turns = versions.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY CMPLNT_NUM ORDER BY delivery DESC) AS turn",
        "min(delivery) OVER (PARTITION BY CMPLNT_NUM ORDER BY delivery DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS following",
    )
    columns = ", ".join(schema.COLUMNS)
    stays = turns.selectExpr("*", f"turn - row_number() OVER (PARTITION BY {columns} ORDER BY turn) AS stay")
    return (
        stays.groupBy(*schema.COLUMNS, "stay")
        .agg(F.min("delivery").alias("valid_from"), F.min_by("following", "turn").alias("valid_to"))
        .drop("stay")
    )


def as_of(history: DataFrame, delivery: int) -> DataFrame:
    """The distinct rows of the clean table as it stood after a delivery."""
    ended = F.coalesce(F.col("valid_to") <= delivery, F.lit(False))
    return history.where((F.col("valid_from") <= delivery) & ~ended).select(*schema.COLUMNS)
