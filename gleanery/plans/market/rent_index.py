"""A quality-adjusted monthly rent index based on a two-way fixed effects model.

Log rent per square metre is modelled as a cell effect (postcode and rooms) plus a month effect. Demeaning within
each cell eliminates the cell effects from the least-squares equations. Spark aggregates the data into a system
with one equation per month, and only that system is solved on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.plans.ads.stored import stored_ads
from gleanery.plans.market.study import IS_PLAUSIBLE_RENT
from gleanery.sources.tables import read_table


def build_month_pair_equations(listings: DataFrame) -> DataFrame:
    """Compute the ``weight`` and weighted log-rent ``difference`` for each pair of months that share a cell."""
    ads = stored_ads(listings).where(f"{IS_PLAUSIBLE_RENT} AND area_m2 > 0")
    cells = (
        ads.groupBy("zip", "rooms", expr("trunc(date_scraped, 'month') AS month"))
        .agg(expr("count(*) AS n"), expr("avg(ln(price_chf / area_m2)) AS level"))
        .groupBy("zip", "rooms")
        .agg(
            expr("collect_list(struct(month, n, level)) AS months"),
            expr("sum(n) AS n_cell"),
        )
    )
    # Each cell has one entry per month, so the date range bounds the number of pairs regardless of the ad count.
    month_pairs = (
        cells.selectExpr("*", "inline(months)")
        .selectExpr("*", "inline(months) AS (other_month, other_n, other_level)")
        .selectExpr("*", "n / n_cell * other_n AS weight")
    )
    return month_pairs.groupBy("month", "other_month").agg(
        expr("sum(weight) AS weight"),
        expr("sum(weight * (level - other_level)) AS difference"),
        expr("sum(IF(month = other_month, n, 0)) AS n_ads"),
    )


def compute_rent_index(listings: DataFrame) -> DataFrame:
    """Compute the monthly index (first month = 100). It is null for months not connected to the first by shared cells."""
    equations = build_month_pair_equations(listings).toArrow()
    month, other_month, weight, difference, n_ads = (
        column.to_numpy() for column in equations.columns
    )
    months, row_indices = np.unique(month, return_inverse=True)
    weights = np.zeros((len(months), len(months)))
    weights[row_indices, np.searchsorted(months, other_month)] = weight
    effects = _solve_month_effects(weights, np.bincount(row_indices, difference))
    output_columns = {
        "month_start": pa.array(months, pa.date32()),
        "n_ads": np.bincount(row_indices, n_ads).astype(np.int64),
        "rent_index": pa.array(100 * np.exp(effects), from_pandas=True),
    }
    return listings.sparkSession.createDataFrame(pa.table(output_columns))


def _solve_month_effects(weights: np.ndarray, differences: np.ndarray) -> np.ndarray:
    is_base_month = np.arange(len(weights)) == 0
    connected = is_base_month
    while (next_connected := weights @ connected > 0).sum() > connected.sum():
        connected = next_connected
    solve_mask = connected & ~is_base_month
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.where(is_base_month, 0.0, np.nan)
    effects[solve_mask] = np.linalg.solve(
        laplacian[np.ix_(solve_mask, solve_mask)], differences[solve_mask]
    )
    return effects


def quality_adjusted_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly rent index that controls for the location and size mix of advertised flats."""
    return compute_rent_index(read_table(spark, data_dir, "listings"))
