"""Rule quality against planted scenario tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import stripped
from fleetlens.operators import rules as R


def _found_types(typed: DataFrame, source: str, types, t: R.Thresholds):
    fired = [F.when(F.coalesce(r.predicate(t), F.lit(False)), F.lit(r.anomaly_type))
             for r in R.rules_for(types, source)]
    return F.array_distinct(F.array_compact(F.array(*fired))) if fired else F.array().cast("array<string>")


def label_evaluation(typed_by_source: dict[str, DataFrame], types=R.DEFAULT_TYPES,
                     t: R.Thresholds = R.Thresholds()) -> DataFrame:
    """tp, fp, fn, precision and recall per anomaly type over typed rows.

    A row is tagged for a type when its trimmed ``_anomaly`` starts with the
    type and an underscore, and found when a rule of that type fires on it
    (for out-of-order messages, the later row of the pair).
    """
    parts = []
    for source, typed in typed_by_source.items():
        found = _found_types(typed, source, types, t)
        rows = typed
        if source == "KAFK" and "A7" in types:
            later = R.out_of_order(typed).select("kafka_partition", "kafka_offset", "timestamp") \
                .distinct().withColumn("_ooo", F.lit(True))
            rows = typed.join(later, ["kafka_partition", "kafka_offset", "timestamp"], "left")
            found = F.when(F.col("_ooo"), F.array_union(found, F.array(F.lit("A7")))).otherwise(found)
        parts.append(rows.select(F.coalesce(stripped("_anomaly"), F.lit("")).alias("tag"), found.alias("found")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    aggs = []
    for ty in types:
        tagged = F.col("tag").startswith(f"{ty}_")
        hit = F.array_contains("found", ty)
        aggs += [F.count_if(tagged & hit).alias(f"{ty}_tp"), F.count_if(~tagged & hit).alias(f"{ty}_fp"),
                 F.count_if(tagged & ~hit).alias(f"{ty}_fn")]
    wide = rows.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(ty).alias("anomaly_type"), F.col(f"{ty}_tp").alias("tp"), F.col(f"{ty}_fp").alias("fp"),
                 F.col(f"{ty}_fn").alias("fn")) for ty in types])).alias("r")).select("r.*")

    def ratio(a: str, b: str):
        den = F.col(a) + F.col(b)
        return F.when(den > 0, F.col(a) / den)

    return long.select("anomaly_type", F.col("tp").cast("bigint"), F.col("fp").cast("bigint"),
                       F.col("fn").cast("bigint"), ratio("tp", "fp").cast("double").alias("precision"),
                       ratio("tp", "fn").cast("double").alias("recall"))
