"""Advertiser segmentation by the audience language distribution of their spots."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotledger.operators.frames import extend, lookup, salted_lookup, total
from spotledger.operators.sequences import with_global_running_total
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import materialize, stage

PROFILES_PER_TASK = 200_000


def advertiser_segments(
    spark: SparkSession, source: Source, *, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster advertisers into non-empty segments using k-means on the share of their spots in each language.

    Identical profiles share a segment, so fewer segments are returned only if there are too few distinct profiles.
    ``distance`` is the Euclidean distance from an advertiser's profile to its segment's centroid.
    """
    rows = views.ledger_rows(open_tables(spark, source), "bill_code", "lang")
    counts = total(rows, ["bill_code", "lang"], spots="count(*)")
    advertisers = total(
        counts,
        ["bill_code"],
        spots="sum(spots)",
        mix="sort_array(collect_list(struct(lang, spots)))",
    )
    shares = (
        "transform(mix, part -> struct(part.lang AS lang, part.spots / spots AS share))"
    )
    advertisers = materialize(
        advertisers.selectExpr("bill_code", "spots", f"{shares} AS shares")
    )
    advertisers = extend(advertisers, profile="md5(to_json(shares))")

    profiles = materialize(total(advertisers, ["profile", "shares"], weight="count(*)"))
    assignments = _with_centroid_distance(
        _fill_empty_segments(_cluster_profiles(profiles, segments, seed), segments)
    )
    return lookup(advertisers, assignments, ["profile"]).select(
        "bill_code", "spots", "segment", "distance"
    )


def _cluster_profiles(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    num_profiles = profiles.count()
    if num_profiles <= segments or segments == 1:
        return materialize(extend(profiles, segment="0"))
    points = _with_features(profiles)
    # Initial centroids are sampled by row position, so partitioning and sort order must depend only on the data.
    num_partitions = math.ceil(num_profiles / PROFILES_PER_TASK)
    points = materialize(
        points.repartition(num_partitions, "profile").sortWithinPartitions("profile")
    )
    kmeans = KMeans(
        k=segments,
        seed=seed,
        weightCol="weight",
        predictionCol="segment",
        maxIter=200,
        tol=1e-9,
    )
    return materialize(kmeans.fit(points).transform(points).drop("features"))


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add ``features``: the shares as a sparse vector with one dimension per language."""
    shares = profiles.selectExpr("profile", "inline(shares)")
    lang_index = stage(
        with_global_running_total(
            shares.select("lang").distinct(), ["lang"], "1", "place"
        ),
        "languages",
    )
    shares = salted_lookup(shares, lang_index, ["lang"], "left(profile, 2)")
    entries = total(
        shares, ["profile"], entries="sort_array(collect_list(struct(place, share)))"
    )
    # Spark SQL has no sparse vector constructor, but from_json can parse VectorUDT's internal representation.
    udt_struct = f"struct(0 AS type, {lang_index.count()} AS size, entries.place AS indices, entries.share AS values)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({udt_struct} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    return profiles.join(
        entries.select("profile", parsed["vector"].alias("features")), "profile"
    )


def _fill_empty_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Reassign profiles one at a time from the largest segments to any empty segments."""
    while True:
        stats = total(
            profiles, ["segment"], size="count(*)", last="max(profile)"
        ).collect()
        empty_ids = sorted(set(range(segments)) - {row.segment for row in stats})
        max_size, profile = max(
            ((row.size, row.last) for row in stats), default=(0, None)
        )
        if not empty_ids or max_size < 2:
            return profiles
        profiles = extend(
            profiles, segment=f"IF(profile = '{profile}', {empty_ids[0]}, segment)"
        )


def _with_centroid_distance(profiles: DataFrame) -> DataFrame:
    """Compute each profile's distance to its centroid. Exact decimal sums make it independent of summation order."""
    to_decimal = "CAST({} AS decimal(27,15))".format
    shares = profiles.selectExpr("profile", "segment", "weight", "inline(shares)")
    centroids = total(
        shares, ["segment", "lang"], mass=f"double(sum({to_decimal('share * weight')}))"
    )
    centroids = lookup(
        centroids, total(profiles, ["segment"], members="sum(weight)"), ["segment"]
    )
    centroids = centroids.selectExpr("segment", "lang", "mass / members AS centre")
    centroid_squared = "CAST(centre * centre AS decimal(26,25))"
    norms = total(centroids, ["segment"], norm=f"sum({centroid_squared})")
    # Each language missing from a profile contributes its squared centroid share. These sum to `norm - covered`.
    sums = total(
        lookup(shares, centroids, ["segment", "lang"]),
        ["profile", "segment"],
        own="sum(CAST(pow(share - centre, 2) AS decimal(26,25)))",
        covered=f"sum({centroid_squared})",
    )
    return lookup(sums, norms, ["segment"]).selectExpr(
        "profile", "segment", "sqrt(own + (norm - covered)) AS distance"
    )
