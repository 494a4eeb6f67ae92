"""Run cleaning and validation stages on a DataFrame in priority order.

Rejected rows are flagged with a reason, not dropped, so the accepted and rejected rows always add up to the input.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Step = Callable[[Column], Column]
Stage = Callable[[DataFrame], DataFrame]


def apply_steps(column: Column, *steps: Step) -> Column:
    """Apply steps to a column from left to right. A pandas UDF is a valid step."""
    for step in steps:
        column = step(column)
    return column


def apply_stages(df: DataFrame, stages: Mapping[int, Stage]) -> DataFrame:
    """Add ``reject_reason`` and run the stages by ascending priority."""
    df = df.selectExpr("*", "string(NULL) AS reject_reason")
    for priority in sorted(stages):
        df = stages[priority](df)
    return df


def make_cleaning_stage(**steps: Step | tuple[Step, ...]) -> Stage:
    """Create a stage that applies the given step or steps to each named column."""
    chains = {
        name: chain if isinstance(chain, tuple) else (chain,)
        for name, chain in steps.items()
    }
    return lambda df: df.withColumns(
        {name: apply_steps(df[name], *chain) for name, chain in chains.items()}
    )


def make_validation_stage(**conditions: str) -> Stage:
    """Create a stage that rejects invalid rows, using the first false or null SQL condition's name as the reason."""
    reason_exprs = ", ".join(
        f"IF({condition}, NULL, '{reason}')" for reason, condition in conditions.items()
    )
    return lambda df: df.withColumn(
        "reject_reason", expr(f"coalesce(reject_reason, {reason_exprs})")
    )


def make_optional_columns_stage(*optional_cols: str) -> Stage:
    """Create a stage that adds any missing optional columns as null strings."""

    def add_missing_columns(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            *(
                f"string(NULL) AS {name}"
                for name in optional_cols
                if name not in df.columns
            ),
        )

    return add_missing_columns


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed every stage."""
    return df.where("reject_reason IS NULL").drop("reject_reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their first rejection reason."""
    return df.where("reject_reason IS NOT NULL")
