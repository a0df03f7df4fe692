"""Who may have received money that started from given addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.sinks.stored import stored

KEY = ["chain_id", "address"]


def follow_money(starts: DataFrame, payments: DataFrame) -> DataFrame:
    """``chain_id, address, hops, at``: every address that a trail of ever later payments reaches.

    ``starts`` has ``chain_id, address, at`` and ``payments`` has ``chain_id, sender,
    receiver, at``, where ``at`` can be ordered within a chain. ``hops`` is the fewest
    payments on a trail, ``at`` the earliest moment at which any trail arrives.

    Each round adds one payment to the trails of addresses that were reached earlier
    than known before; the others have nothing new to pass on. Rounds go on until
    no address is reached earlier.
    """
    paid = stored(payments, "payments")
    reached = stored(starts.groupBy(*KEY).agg(F.min("at").alias("at")).withColumn("hops", F.lit(0)), "reached")
    earlier, hops = reached, 0
    while not earlier.isEmpty():
        hops += 1
        holders = earlier.select("chain_id", F.col("address").alias("sender"), F.col("at").alias("since"))
        passed = paid.join(holders, ["chain_id", "sender"]).where("at > since")
        found = passed.groupBy("chain_id", F.col("receiver").alias("address")).agg(F.min("at").alias("new_at"))
        better = found.join(reached, KEY, "left").where("at IS NULL OR new_at < at").select(
            *KEY, F.col("new_at").alias("at"), F.coalesce("hops", F.lit(hops)).alias("hops")
        )
        earlier = stored(better, "reached-earlier")
        # An address keeps its fewest hops and takes the earlier moment.
        reached = stored(reached.union(earlier.select(reached.columns)).groupBy(*KEY).agg(F.min("at").alias("at"), F.min("hops").alias("hops")), "reached")
    return reached.select(*KEY, "hops", "at")
