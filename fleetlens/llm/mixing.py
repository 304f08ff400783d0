"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times.  The mean is
the target repetition rate of its source, so each source fills its share of the
mix in expectation, up- and down-sampling alike.  The count is the inverse of
the Poisson distribution at a uniform number hashed from the row and a seed:
the same input and seed give the same mix however Spark splits the work.  The
copies are then shuffled globally.  Only built-in functions are used.

A null source is a source of its own.  A source without any text, or without a
target weight, has the rate 1 or 0.  A null text has length 0 but is repeated
like any other.  Rows that repeat id and text draw the same count.  An empty
table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import session, stored

#: Means above this are drawn as sums of independent parts, so the inversion stays exact for any rate.
PART_MEAN = 8.0
#: Values of one part; above this the probability at PART_MEAN is below 1e-30.
PART_MAX = 64


def source_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                 weights: dict[str, float] | None = None, flatten: float = 0.7, growth: float = 1.0) -> DataFrame:
    """(source, amount, rate): characters and mean repetition rate per source.

    ``weights`` gives target shares by source; without it the shares are the
    amounts to the power ``flatten``, which lifts small sources.  ``growth`` is
    the size of the mix relative to the input."""
    amounts = (docs.groupBy(F.col(source_col).alias("source"))
               .agg(F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double")).alias("amount")))
    if weights is None:
        aimed = amounts.withColumn("weight", F.pow("amount", F.lit(flatten)))
    else:
        spark = docs.sparkSession
        shares = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        aimed = (amounts.join(shares.withColumnRenamed("source", "named"), F.col("source").cast("string").eqNullSafe(F.col("named")), "left")
                 .select("source", "amount", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    aimed = stored(aimed, "source-amounts")
    total = aimed.agg(F.coalesce(F.sum("amount"), F.lit(0.0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    rate = F.col("weight") / F.lit(total[1]) * F.lit(total[0] * growth) / F.col("amount")
    return aimed.select("source", "amount", F.when(F.col("amount") > 0, rate).otherwise(F.lit(1.0)).alias("rate"))


def with_quantiles(rates: DataFrame) -> DataFrame:
    """Add ``parts``, the number of independent Poisson parts whose sum has the
    mean ``rate``, and ``cdf``, the distribution function of one part."""
    parts = F.greatest(F.ceil(F.col("rate") / F.lit(PART_MEAN)), F.lit(1)).cast("int")
    mean = F.col("rate") / F.col("parts")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))

    def step(s, k):
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(s["cdf"], F.array(F.element_at(s["cdf"], -1) + p)).alias("cdf"))

    return (rates.withColumn("parts", parts)
            .withColumn("cdf", F.aggregate(F.sequence(F.lit(1), F.lit(PART_MAX)), start, step, lambda s: s["cdf"])))


def poisson_count(key, parts, cdf) -> F.Column:
    """The inverse of the distribution at one uniform number per part, hashed
    from ``key``: how many values have a distribution function below it."""
    def draw(part):
        uniform = (F.xxhash64(key, part).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.size(F.filter(cdf, lambda c: c < uniform))

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + draw(part))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, growth: float = 1.0,
        seed: int = 42, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        copy_col: str | None = "copy") -> DataFrame:
    """The mixed corpus in random order: the columns of ``docs``, and the
    number of the copy (from 1) in ``copy_col`` unless that is None.  A column
    of ``docs`` that already has this name is replaced."""
    session(docs.sparkSession)
    rates = stored(with_quantiles(source_rates(docs, source_col, text_col, weights, flatten, growth)), "source-rates")
    names = [c for c in docs.columns if c != copy_col]
    rows = docs.select(F.struct(*names).alias("row"), F.col(source_col).alias("from_source"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"))
    # The planner broadcasts the rates only where their measured size allows it.
    counted = rows.join(rates, F.col("from_source").eqNullSafe(F.col("source")))
    copies = (counted.withColumn("times", poisson_count(F.col("key"), F.col("parts"), F.col("cdf"))).where("times > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy_no")))
    order = F.xxhash64("key", "copy_no", F.lit("order"))
    mixed = (copies.withColumn("order", order).repartition(F.col("order")).sortWithinPartitions("order"))
    return mixed.select("row.*", *([F.col("copy_no").alias(copy_col)] if copy_col else []))
