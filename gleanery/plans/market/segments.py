"""Cluster postcodes into rental market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from gleanery.operators.quantiles import compute_exact_quantiles
from gleanery.plans.ads.stored import stored_ads
from gleanery.plans.market.study import DAYS_ONLINE, RENT_PER_M2
from gleanery.sources.folders import checkpoint
from gleanery.sources.tables import read_table

_FEATURES = {
    "median_per_m2": RENT_PER_M2,
    "median_area_m2": "area_m2",
    "median_days_online": DAYS_ONLINE,
}


def build_postcode_profiles(listings: DataFrame, min_ads: int = 5) -> DataFrame:
    """Compute exact medians of rent per square metre, area and days online for postcodes with at least ``min_ads`` ads."""
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in _FEATURES.items()
    )
    ads = stored_ads(listings).filter("price_chf > 0 AND area_m2 > 0")
    unpivoted = ads.selectExpr(
        "zip", f"stack({len(_FEATURES)}, {stack_args}) AS (feature, value)"
    )
    medians = compute_exact_quantiles(
        unpivoted, ["zip", "feature"], "value", {"median": 0.5}
    ).filter(f"n >= {min_ads}")
    return medians.groupBy("zip", F.expr("n AS n_ads")).agg(
        *(
            F.expr(f"max(IF(feature = '{name}', median, NULL)) AS {name}")
            for name in _FEATURES
        )
    )


def with_segment(profiles: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add a k-means ``segment`` to the output of `build_postcode_profiles`, with features standardized to unit variance."""
    profiles = checkpoint(profiles)
    feature_stats = profiles.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return profiles.selectExpr("*", "0 AS segment")
    scaled_features = (
        (profiles[name] - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    training_data = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The default block solver fails on any partition with fewer rows than features.
    model = KMeans(
        k=n_segments,
        solver="row",
        seed=seed,
        maxIter=100,
        tol=0.01,
        predictionCol="segment",
    ).fit(training_data)
    return model.transform(training_data).drop("features")


def postcode_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcodes into five rental market segments by price level, flat size and time online."""
    return with_segment(
        build_postcode_profiles(read_table(spark, data_dir, "listings"))
    )
