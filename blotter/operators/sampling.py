"""Reproducible stratified sampling with an exact quota per stratum.

Bernoulli sampling (``rand() < f``) misses a stratum's expected size by
several standard deviations somewhere once there are hundreds of strata.
Here every stratum gets exactly ``round(n * f)`` rows:

1. each row gets a uniform key ``u`` from a seeded hash of its values
   (identical rows get identical keys, which is harmless because identical
   rows are interchangeable in the sample) and a bucket ``floor(u * B)``;
2. rows are counted per (stratum, bucket) and the stratum's quota is
   spread over its buckets by cumulative rounding, so the bucket quotas
   add up to the stratum quota exactly;
3. within each (stratum, bucket) the rows with the smallest keys fill the
   bucket's quota.

Ranking happens per (stratum, bucket), so even a stratum holding a third of
all rows is split over ``B`` tasks. The result depends only on the data,
``f`` and the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col
DEFAULT_BUCKETS = 1024


def stratified_sample(
    df: DataFrame,
    strata: list[str],
    fraction: float,
    seed: int = 0,
    buckets: int = DEFAULT_BUCKETS,
    key_columns: list[str] | None = None,
) -> DataFrame:
    """Rows of ``df`` sampled to ``round(n * fraction)`` rows per stratum (NULL is its own stratum).

    ``key_columns`` (default: all columns) feed the hash; the counting pass
    then reads only them and the strata, and rows with equal keys are
    ordered by all their values, so the result stays repeatable.
    """
    columns = df.columns
    h = F.xxhash64(F.lit(seed), *[c(name) for name in (key_columns or columns)])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    keyed = df.withColumn("_u", u).withColumn("_bucket", F.floor(c("_u") * buckets).cast("int"))
    # Stratum keys compared NULL-safely through a struct.
    keyed = keyed.withColumn("_stratum", F.struct(*[c(name) for name in strata]))
    per_bucket = keyed.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.sum("_n").over(w)
    quota = F.floor(cumulative * fraction + 0.5) - F.floor((cumulative - c("_n")) * fraction + 0.5)
    quotas = per_bucket.select("_stratum", "_bucket", quota.cast("bigint").alias("_quota")).where(c("_quota") > 0)
    # Buckets without a quota drop out here, before the ranking shuffles rows.
    joined = keyed.join(quotas, ["_stratum", "_bucket"])
    order = [c("_u")] + [c(name).asc_nulls_first() for name in columns]
    rank = F.row_number().over(Window.partitionBy("_stratum", "_bucket").orderBy(*order))
    return joined.withColumn("_rank", rank).where(c("_rank") <= c("_quota")).select(*columns)


def first_n(df: DataFrame, n: int, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, the same ones every time for the same input and ``n``.

    Rows are ordered by a hash of their values, then by the values. The hash
    range is cut into buckets; counting them shows which lie within the first
    ``n`` rows as a whole and how many rows the last of them adds, so no task
    or driver ever holds ``n`` rows at once. The input is read twice, once for
    the counts; the second time only rows of the buckets needed go on. A join
    picks those: Spark would rewrite a filter on a hash of all columns in every
    combination of their names and definitions, which takes hours for a wide view.
    """
    columns = df.columns
    keyed = df.withColumn("_h", F.xxhash64(*columns))
    # Never NULL, so the join needs no filter for that either.
    bucket = F.coalesce(F.floor((c("_h") / 2.0**64 + 0.5) * (buckets - 1)), F.lit(0))
    keyed = keyed.withColumn("_bucket", bucket)
    last, remaining = -1, n
    for bucket, count in sorted((r["_bucket"], r["count"]) for r in keyed.groupBy("_bucket").count().collect()):
        if count > remaining:
            last = bucket
            break
        remaining -= count
    else:
        return df
    order = [c("_h")] + [c(name).asc_nulls_first() for name in columns]
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    needed = F.broadcast(df.sparkSession.range(last + 1).toDF("_bucket"))
    ranked = keyed.join(needed, "_bucket", "left_semi").withColumn("_rank", rank)
    return ranked.where((c("_bucket") < last) | (c("_rank") <= remaining)).select(*columns)
