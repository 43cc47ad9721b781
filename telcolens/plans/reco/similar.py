"""Similar-member recommendations: plans chosen by a member's ten nearest regional peers.

Each region keeps a deterministic candidate pool of at most 10,000 members.
Profiles are standardised per region with the pool's statistics. Targets
(every candidate) are matched against their region's pool by exact cosine
similarity in NumPy, in groups of (region, target bucket): each group holds
a bounded slice of targets and one copy of the region's pool, so work per
task is bounded by the pool cap and the bucket size, whatever the region's
size, and only the ten best neighbours per target ever leave the task.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.functions.dates import as_of_literal
from telcolens.plans.context import JobContext
from telcolens.plans.reco.profiles import standardise
from telcolens.plans.reco.rules import DEFAULT_RULES, RuleConfig
from telcolens.plans.subscriptions import current_plan
from telcolens.session import shared_dir
from telcolens.sources.catalog import latest_per_member

POOL_SIZE = 10_000
NEIGHBOURS = 10
TARGETS_PER_TASK = 10_000
HASH_MULTIPLIER = 48271
HASH_MODULUS = 2147483647
VOTE_POINTS = 10
AGE_BONUS = 20
FAMILY_BONUS = 15
SIMILAR_SNAPSHOT = "similar_recommend_snapshot"

SIMILARITY_FEATURES = [
    "household_type", "total_usage_amount", "usage_active_days_30d", "avg_monthly_bill",
    "usage_peak_hour", "total_consult_count", "age",
]

NEIGHBOUR_SCHEMA = "member_id long, neighbour_id long, similarity double, rank int"


def candidates(ctx: JobContext, near: int | None = None) -> DataFrame:
    """Members with a region and latest usage, monetary and consultation rows, with raw features.

    With `near`, only members of that member's region; features of others are dropped before any aggregate.
    """
    members = ctx.table("members").where(F.col("region").isNotNull()).select(
        "member_id", "region", "household_type", "birth_date"
    )
    if near is not None:
        own_region = members.where(F.col("member_id") == F.lit(near).cast("bigint")).select("region")
        members = members.join(own_region, "region", "left_semi")

    def latest(table: str, *columns: str) -> DataFrame:
        rows = ctx.table(table).select("member_id", "feature_base_date", *columns)
        if near is not None:
            rows = rows.join(members.select("member_id"), "member_id", "left_semi")
        return latest_per_member(rows).drop("feature_base_date")

    usage = latest("feature_usage", "total_usage_amount", "usage_active_days_30d", "usage_peak_hour")
    monetary = latest("feature_monetary", "avg_monthly_bill")
    consult = latest("feature_consultation", "total_consult_count")
    joined = members.join(usage, "member_id").join(monetary, "member_id").join(consult, "member_id")
    age = F.coalesce(F.year(as_of_literal(ctx.as_of)) - F.year("birth_date"), F.lit(0))
    return joined.select(
        "member_id",
        "region",
        F.col("household_type"),
        age.alias("age"),
        *[c for c in ("total_usage_amount", "usage_active_days_30d", "usage_peak_hour", "avg_monthly_bill", "total_consult_count")],
    ).fillna(0, subset=SIMILARITY_FEATURES)


def pool_hash(member_id):
    return (member_id * F.lit(HASH_MULTIPLIER)) % F.lit(HASH_MODULUS)


def region_pool(cands: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """First `size` candidates per region by (hash, member_id), with pool_rank.

    A rank filter over a window: Spark keeps a per-task top-`size` per region
    before the shuffle, so a huge region sends at most `size` rows per task.
    """
    w = Window.partitionBy("region").orderBy(pool_hash(F.col("member_id")), F.col("member_id"))
    return cands.withColumn("pool_rank", F.row_number().over(w)).where(F.col("pool_rank") <= size)


def _nearest(key, targets: pd.DataFrame, pool: pd.DataFrame) -> pd.DataFrame:
    """Exact top-NEIGHBOURS by cosine (desc), then member_id (asc), excluding the target itself."""
    if targets.empty or pool.empty:
        return pd.DataFrame({"member_id": [], "neighbour_id": [], "similarity": [], "rank": []}).astype(
            {"member_id": "int64", "neighbour_id": "int64", "similarity": "float64", "rank": "int32"}
        )
    pool = pool.sort_values("member_id", kind="stable")
    pid = pool["member_id"].to_numpy(np.int64)
    pv = np.stack(pool["features"].to_numpy()).astype(np.float64)
    pn = np.linalg.norm(pv, axis=1)
    tid = targets["member_id"].to_numpy(np.int64)
    tv = np.stack(targets["features"].to_numpy()).astype(np.float64)
    tn = np.linalg.norm(tv, axis=1)
    out_m, out_n, out_s, out_r = [], [], [], []
    for start in range(0, len(tid), 256):
        ids = tid[start:start + 256]
        dots = tv[start:start + 256] @ pv.T
        denom = np.outer(tn[start:start + 256], pn)
        sims = np.where(denom == 0, 0.0, dots / np.where(denom == 0, 1.0, denom))
        sims[ids[:, None] == pid[None, :]] = -np.inf
        for row, me in enumerate(ids):
            s = sims[row]
            k = min(NEIGHBOURS, int(np.isfinite(s).sum()))
            if k == 0:
                continue
            # Everything at least as similar as the k-th best, then exact order with id tie-break.
            kth = np.partition(s, len(s) - k)[len(s) - k]
            cand = np.nonzero(s >= kth)[0]
            order = np.lexsort((pid[cand], -s[cand]))[:k]
            chosen = cand[order]
            out_m.extend([me] * k)
            out_n.extend(pid[chosen].tolist())
            out_s.extend(s[chosen].tolist())
            out_r.extend(range(1, k + 1))
    return pd.DataFrame({
        "member_id": np.array(out_m, dtype=np.int64),
        "neighbour_id": np.array(out_n, dtype=np.int64),
        "similarity": np.array(out_s, dtype=np.float64),
        "rank": np.array(out_r, dtype=np.int32),
    })


def target_buckets(cands: DataFrame, per_task: int) -> DataFrame:
    """(region, buckets): into how many groups a region's targets are dealt so that none is too large."""
    return cands.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / per_task).cast("int").alias("buckets"))


def _own_columns(df: DataFrame) -> DataFrame:
    """The same rows with columns of their own, for a cogroup with a frame of the same origin."""
    return df.toDF(*[f"_{c}" for c in df.columns]).toDF(*df.columns)


def checkpointed_candidates(ctx: JobContext, near: int | None = None) -> DataFrame:
    """Candidates materialised once in the shared folder: region counts, pool, statistics,
    targets and pool copies all read them."""
    shared_dir(ctx.spark)
    return candidates(ctx, near).checkpoint(eager=True)


def similar_members(ctx: JobContext, size: int = POOL_SIZE, member_id: int | None = None) -> DataFrame:
    """The most similar pool members of every candidate, or of one, for whom only its region is read."""
    cands = checkpointed_candidates(ctx, member_id)
    asked = cands if member_id is None else cands.where(F.col("member_id") == F.lit(member_id).cast("bigint"))
    # The pool is at most `size` rows per region; materialised once for its several readers.
    pool = region_pool(cands, size).checkpoint(eager=True)
    # Standardise with each region's pool statistics (one row per region, size-checked broadcast).
    scaled_targets = standardise(asked, SIMILARITY_FEATURES, by=["region"], fit_on=pool)
    scaled_pool = standardise(pool, SIMILARITY_FEATURES, by=["region"], fit_on=pool)
    buckets = target_buckets(asked, TARGETS_PER_TASK)
    targets = scaled_targets.join(buckets, "region").select(
        "region", F.pmod(F.xxhash64("member_id"), "buckets").cast("int").alias("bucket"), "member_id", "features"
    )
    pool_copies = scaled_pool.join(buckets, "region").select(
        "region", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"), "member_id", "features"
    )
    return (
        targets.groupBy("region", "bucket")
        .cogroup(_own_columns(pool_copies).groupBy("region", "bucket"))
        .applyInPandas(_nearest, NEIGHBOUR_SCHEMA)
    )


LSH_TABLES = 6
LSH_BITS = 3
LSH_SEED = 42
APPROX_SCHEMA = "member_id long, neighbour_id long, similarity double"


def _hyperplanes(dims: int, tables: int = LSH_TABLES, bits: int = LSH_BITS, seed: int = LSH_SEED) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((tables, bits, dims))


def _signature(features, planes: np.ndarray, table: int):
    """Bucket of a vector in one hash table: the sign pattern of its projections."""
    sig = F.lit(0)
    for b in range(planes.shape[1]):
        w = planes[table, b]
        dot = F.aggregate(
            F.zip_with(features, F.array(*[F.lit(float(x)) for x in w]), lambda x, y: x * y),
            F.lit(0.0), lambda acc, v: acc + v,
        )
        sig = sig + F.when(dot >= 0, F.lit(1 << b)).otherwise(F.lit(0))
    return sig


def _nearest_in_bucket(key, targets: pd.DataFrame, pool: pd.DataFrame) -> pd.DataFrame:
    out = _nearest(key, targets, pool)
    return out[["member_id", "neighbour_id", "similarity"]]


def similar_members_lsh(ctx: JobContext, size: int = POOL_SIZE) -> DataFrame:
    """Approximate ten nearest pool neighbours per target by cosine.

    Random-hyperplane hashing: in each of LSH_TABLES tables a vector falls in
    one of 2**LSH_BITS buckets by the signs of its projections; a target is
    compared exactly only with pool members sharing a bucket in some table,
    in groups of (region, table, bucket, target bucket). Each table keeps its
    best ten per target; the union is cut to the best ten per member. Every
    similarity returned is exact; only the candidate set is approximate.
    """
    cands = checkpointed_candidates(ctx)
    pool = region_pool(cands, size).checkpoint(eager=True)
    scaled_targets = standardise(cands, SIMILARITY_FEATURES, by=["region"], fit_on=pool)
    scaled_pool = standardise(pool, SIMILARITY_FEATURES, by=["region"], fit_on=pool)
    planes = _hyperplanes(len(SIMILARITY_FEATURES))
    # Targets per group shrink by the bucket count, so fewer target buckets are needed.
    buckets = target_buckets(cands, TARGETS_PER_TASK * (1 << LSH_BITS))
    tables = F.array(*[
        F.named_struct(F.lit("t"), F.lit(t), F.lit("sig"), _signature(F.col("features"), planes, t)) for t in range(LSH_TABLES)
    ])
    targets = scaled_targets.join(buckets, "region").select(
        "region", F.explode(tables).alias("h"), F.pmod(F.xxhash64("member_id"), "buckets").cast("int").alias("bucket"),
        "member_id", "features",
    ).select("region", "h.t", "h.sig", "bucket", "member_id", "features")
    pool_copies = scaled_pool.join(buckets, "region").select(
        "region", F.explode(tables).alias("h"), "buckets", "member_id", "features"
    ).select(
        "region", "h.t", "h.sig", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"), "member_id", "features"
    )
    per_table = (
        targets.groupBy("region", "t", "sig", "bucket")
        .cogroup(_own_columns(pool_copies).groupBy("region", "t", "sig", "bucket"))
        .applyInPandas(_nearest_in_bucket, APPROX_SCHEMA)
    )
    # At most LSH_TABLES * NEIGHBOURS rows per member reach this window.
    unique = per_table.dropDuplicates(["member_id", "neighbour_id"])
    w = Window.partitionBy("member_id").orderBy(F.col("similarity").desc(), F.col("neighbour_id").asc())
    return unique.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= NEIGHBOURS).drop("_r")


def neighbour_votes(ctx: JobContext, neighbours: DataFrame | None = None, plans: DataFrame | None = None) -> DataFrame:
    """Votes per (member, plan) among its neighbours, excluding the member's own plan; by default the current ones count."""
    neighbours = neighbours if neighbours is not None else similar_members(ctx)
    plans = (plans if plans is not None else current_plan(ctx)).select("member_id", "product_id")
    theirs = neighbours.join(plans.withColumnRenamed("member_id", "neighbour_id"), "neighbour_id")
    mine = plans.withColumnRenamed("product_id", "own_product_id")
    votes = theirs.join(mine, "member_id", "left").where(~F.col("product_id").eqNullSafe(F.col("own_product_id")))
    return votes.groupBy("member_id", "product_id").agg(F.count(F.lit(1)).alias("votes"))


def similar_reco_top3(ctx: JobContext, votes: DataFrame | None = None, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Top three plans per member: 10 points per vote, one age bonus and a family bonus, with reasons."""
    votes = votes if votes is not None else neighbour_votes(ctx)
    members = candidates(ctx).select("member_id", "age", "household_type")
    products = ctx.dimension("products").select("product_id", "product_name", "price")
    rows = votes.join(members, "member_id").join(products, "product_id")
    name, age = F.col("product_name"), F.col("age")
    age_bonus = None
    for word, lo, hi in cfg.age_bands:
        cond = F.coalesce(name.contains(word), F.lit(False)) & (age >= lo) & (age <= hi)
        reason = F.lit(f"{word} plan, age within {max(lo, 0)}-{min(hi, 120)}.")
        age_bonus = F.when(cond, F.struct(F.lit(AGE_BONUS).alias("p"), reason.alias("r"))) if age_bonus is None else age_bonus.when(
            cond, F.struct(F.lit(AGE_BONUS).alias("p"), reason.alias("r"))
        )
    age_bonus = age_bonus.otherwise(F.struct(F.lit(0).alias("p"), F.lit(None).cast("string").alias("r")))
    family = (F.col("household_type") >= cfg.family_min_household) & F.lit(False)
    for w in cfg.family_keywords:
        family = family | ((F.col("household_type") >= cfg.family_min_household) & F.coalesce(name.contains(w), F.lit(False)))
    scored = rows.withColumn("_age", age_bonus).select(
        "member_id",
        "product_id",
        F.col("product_name").alias("recommended_product"),
        "price",
        (F.col("votes") * VOTE_POINTS + F.col("_age.p") + F.when(family, FAMILY_BONUS).otherwise(0)).cast("int").alias("score"),
        F.concat_ws(
            " ",
            F.format_string("Held by %d of the nearest members.", F.col("votes")),
            F.col("_age.r"),
            F.when(family, F.lit("Three or more people live in the household.")),
        ).alias("reason"),
    )
    w = Window.partitionBy("member_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 3)


def similar_member_recommendations(ctx: JobContext, member_id: int | None = None) -> DataFrame:
    """Recommendations for every candidate member, stored as a snapshot, or for one, compared with its region only."""
    votes = neighbour_votes(ctx, similar_members(ctx, member_id=member_id))
    top = similar_reco_top3(ctx, votes).withColumn("created_at", F.to_date(as_of_literal(ctx.as_of)))
    return ctx.refresh(SIMILAR_SNAPSHOT, top, key="member_id") if member_id is None else top


def region_pool_stats(ctx: JobContext) -> DataFrame:
    """Per region: candidates, pool size, share of all candidates, and the pool's means and deviations used for scaling."""
    cands = checkpointed_candidates(ctx)
    spread = [F.stddev_pop(F.col(c).cast("double")) for c in SIMILARITY_FEATURES]
    pool = region_pool(cands).groupBy("region").agg(
        F.count(F.lit(1)).alias("pool_size"),
        F.array(*[F.avg(F.col(c).cast("double")) for c in SIMILARITY_FEATURES]).alias("means"),
        F.array(*[F.when(s == 0, F.lit(1.0)).otherwise(s) for s in spread]).alias("stds"),
    )
    counts = cands.groupBy("region").agg(F.count(F.lit(1)).alias("candidates"))
    share = F.col("candidates") / F.sum("candidates").over(Window.partitionBy())
    return counts.withColumn("candidate_share", share).join(pool, "region").select(
        "region", "candidates", "pool_size", "candidate_share", "means", "stds"
    )


# -- jobs taking (spark, source_dir)

def region_pool_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_pool(candidates(JobContext.open(spark, source_dir))).select("region", "member_id", F.col("pool_rank").cast("int"))


def similar_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_members(JobContext.open(spark, source_dir))


def similar_members_lsh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_members_lsh(JobContext.open(spark, source_dir))


def neighbour_votes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbour_votes(JobContext.open(spark, source_dir))


def similar_reco_top3_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_reco_top3(JobContext.open(spark, source_dir))


def similar_member_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_member_recommendations(JobContext.open(spark, source_dir))


def region_pool_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_pool_stats(JobContext.open(spark, source_dir))


def member_recommendation_job(spark: SparkSession, source_dir: str, member_id: int | None = None) -> DataFrame:
    """Recommendations for one member, computed on request; by default the first member with votes."""
    ctx = JobContext.open(spark, source_dir)
    if member_id is None:
        first = neighbour_votes(ctx).agg(F.min("member_id")).first()[0]
        member_id = -1 if first is None else first
    return similar_member_recommendations(ctx, member_id).select(
        "member_id", "recommended_product", "price", "score", "reason", F.col("created_at").cast("string").alias("created_at"), "rank"
    )


# Reference SQL (DuckDB).
REGION_POOL_SQL = """
WITH c AS (
  SELECT m.member_id, m.region FROM members m
  WHERE m.region IS NOT NULL
    AND m.member_id IN (SELECT member_id FROM feature_usage)
    AND m.member_id IN (SELECT member_id FROM feature_monetary)
    AND m.member_id IN (SELECT member_id FROM feature_consultation)
)
SELECT region, member_id, CAST(pool_rank AS INTEGER) AS pool_rank FROM (
  SELECT region, member_id,
    row_number() OVER (PARTITION BY region ORDER BY (member_id * 48271) % 2147483647, member_id) AS pool_rank
  FROM c
) WHERE pool_rank <= 10000
"""
