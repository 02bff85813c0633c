"""Primary key, foreign key and not-null checks that report violations or fail the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from tillhouse.operators.joins import anti_join
from tillhouse.operators.rows import union_all


class ConstraintViolation(RuntimeError):
    """Raised when rows violate constraints; ``violations`` maps constraint names to counts."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{name}: {count}" for name, count in violations.items())
        )
        self.violations = dict(violations)


def find_primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    is_violation = col("row_count") > 1
    for column in key_cols:
        is_violation |= isnull(column)
    return (
        df.groupBy(*key_cols).agg(F.count("*").alias("row_count")).filter(is_violation)
    )


def find_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where a required column is null."""
    return df.filter(isnull(column))


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null foreign key is missing from the parent table."""
    return anti_join(df.filter(isnotnull(key)), parent_df.select(key))


def count_rows(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with one row-count column per named DataFrame."""
    labels = union_all(df.select(lit(name).alias("name")) for name, df in dfs.items())
    return labels.agg(*[count_if(col("name") == name).alias(name) for name in dfs])


def enforce_constraints(violations: Mapping[str, DataFrame]) -> None:
    """Count all violations in one job and raise :class:`ConstraintViolation` if there are any."""
    counts = count_rows(violations).first().asDict()
    if any(counts.values()):
        raise ConstraintViolation(
            {name: count for name, count in counts.items() if count}
        )
