"""What users do one after another: purchase funnels and common paths."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.event_chains import event_chains
from quarry.sources.tables import read_table

DAY_SECONDS = 24 * 3600


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views that lead to a click and a purchase within a day, and where the others stopped."""
    chains = event_chains(read_table(spark, base_dir, "events").distinct(), ["view", "click", "purchase"], DAY_SECONDS)
    ids = [F.get("event_ids", F.lit(i)).alias(name) for i, name in enumerate(("view_id", "click_id", "purchase_id"))]
    return chains.select("user_id", *ids, F.when(F.col("outcome") == "complete", "bought").otherwise(F.col("outcome")).alias("outcome"))


def frequent_paths(journeys: DataFrame, percent: int = 1) -> DataFrame:
    """Sequences of steps that at least ``percent`` of the journeys (``steps array<string>``) contain, gaps allowed."""
    n = journeys.count()
    if not n:
        return journeys.sparkSession.createDataFrame([], "path array<string>, n_journeys long, support double")
    needed = -(-n * percent // 100)
    sequences = journeys.select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    # Half a journey less than needed, so that rounding can't ask for one more.
    found = PrefixSpan(minSupport=(needed - 0.5) / n, maxPatternLength=2 ** 31 - 1).findFrequentSequentialPatterns(sequences)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_journeys"), (F.col("freq") / F.lit(n)).alias("support"))


def user_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths that at least one in a hundred daily journeys takes."""
    events = read_table(spark, base_dir, "events").where("user_id is not null and ts is not null and event_type is not null").distinct()
    steps = F.transform(F.sort_array(F.collect_list(F.struct("ts", "event_id", "event_type"))), lambda e: e["event_type"])
    return frequent_paths(events.groupBy("user_id", F.to_date("ts")).agg(steps.alias("steps")))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT row_number() OVER () AS r, * FROM (SELECT DISTINCT * FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)),
v AS (SELECT * FROM e WHERE event_type = 'view'), c AS (SELECT * FROM e WHERE event_type = 'click'),
p AS (SELECT * FROM e WHERE event_type = 'purchase'),
vc AS (SELECT v.user_id, v.event_id AS view_id, v.ts AS started, v.r AS v_row, c.event_id AS click_id, c.ts AS clicked, c.r AS c_row
       FROM v LEFT JOIN c ON c.user_id = v.user_id AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR)
SELECT vc.user_id, view_id, click_id, p.event_id AS purchase_id,
       CASE WHEN p.r IS NOT NULL THEN 'bought'
            WHEN (SELECT max(ts) FROM e) > started + INTERVAL 24 HOUR THEN 'timed_out' ELSE 'open' END AS outcome
FROM vc LEFT JOIN p ON p.user_id = vc.user_id AND p.ts > clicked AND p.ts <= started + INTERVAL 24 HOUR
"""
