"""Feature centring and scaling.

MLlib's scalers are unsuitable here. RobustScaler uses approximate, uninterpolated quartiles and zeroes out any column
whose interquartile range is 0, which includes every rare flag. StandardScaler uses the sample standard deviation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    concat,
    from_json,
    lit,
    stddev_pop,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from riskloom.functions.numeric import double_sql, quoted, nullify_non_finite
from riskloom.operators.quantiles import QUARTILES, column_quantiles
from riskloom.operators.series import melt, aggregate_by_feature
from riskloom.operators.shares import SHARES, CategoryDictionary
from riskloom.sources import files
from riskloom.sources.schemas import require_columns

SCALINGS = ("robust", "standard")
# Up to this many categories, a dense array is cheaper to build than a sparse vector.
MOST_DENSE_CATEGORIES = 256


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(x - centre) / spread``. A column with no values at fit time scales to null.

    If ``categories`` is set, :meth:`vector` appends the scaled category shares after the columns.
    """

    columns: list[str]
    centres: list[float | None]
    spreads: list[float]
    categories: CategoryDictionary | None = None

    @property
    def inputs(self) -> list[str]:
        """The input columns required by :meth:`vector`."""
        return [*self.columns, SHARES] if self.categories else self.columns

    @property
    def is_sparse(self) -> bool:
        """Whether there are enough categories to make :meth:`sparse_vector` cheaper than a dense array."""
        return (
            bool(self.categories)
            and len(self.categories.scales) > MOST_DENSE_CATEGORIES
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], scaling: str) -> Self:
        """Fit a scaler using the given ``scaling`` method, which must be one of :data:`SCALINGS`."""
        if scaling not in SCALINGS:
            raise ValueError(
                f"unknown scaling {scaling!r}; choose from {list(SCALINGS)}"
            )
        return (
            cls.robust(df, columns)
            if scaling == "robust"
            else cls.standard(df, columns)
        )

    @classmethod
    def robust(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit each column's median and interquartile range (IQR). An IQR of 0 is replaced with 1."""
        require_columns(df, columns)
        quartiles = column_quantiles(df, columns, QUARTILES).values()
        spreads = [1.0 if q1 == q3 else q3 - q1 for q1, _, q3 in quartiles]
        return cls(list(columns), [median for _, median, _ in quartiles], spreads)

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit each column's mean and population standard deviation. A standard deviation of 0 is replaced with 1."""
        require_columns(df, columns)
        moments = avg("value").alias("mean"), stddev_pop("value").alias("std")
        stats = {
            row.feature: row
            for row in aggregate_by_feature(
                melt(df, columns), columns, *moments
            ).collect()
        }
        return cls(
            list(columns),
            [stats[c].mean for c in columns],
            [stats[c].std or 1.0 for c in columns],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values; NaN and infinities become null."""
        require_columns(df, self.columns)
        return nullify_non_finite(df, self.columns).withColumns(
            dict(zip(self.columns, map(F.expr, self._formulas({}))))
        )

    def vector(self, sql_overrides: Mapping[str, str] | None = None) -> Column:
        """Build an array of the scaled columns in fitted order. ``sql_overrides`` maps columns to replacement SQL."""
        return (
            concat(self._array(sql_overrides), self.categories.vector())
            if self.categories
            else self._array(sql_overrides)
        )

    def sparse_vector(self, sql_overrides: Mapping[str, str] | None = None) -> Column:
        """Return :meth:`vector` as a sparse MLlib vector, built in the JVM without materialising the dense vector."""
        scaled_values = self._array(sql_overrides).cast("array<double>")
        entries = F.transform(
            scaled_values,
            lambda value, index: struct(index.alias("slot"), value.alias("value")),
        )
        size = len(self.columns)
        if self.categories:
            entries, size = concat(entries, self.categories.entries(size)), size + len(
                self.categories.scales
            )

        def to_vector_struct(nonzero: Column) -> Column:
            fields = {
                "type": lit(0),
                "size": lit(size),
                "indices": nonzero["slot"],
                "values": nonzero["value"],
            }
            return struct(*[field.alias(name) for name, field in fields.items()])

        # Spark SQL has no sparse vector constructor, but from_json can parse VectorUDT's internal representation.
        vector_struct = F.transform(
            array(F.filter(entries, lambda entry: entry["value"] != 0)),
            to_vector_struct,
        )[0]
        return from_json(
            to_json(struct(vector_struct.alias("own"))),
            StructType().add("own", VectorUDT()),
        )["own"]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted parameters to ``scaler.json`` in ``directory``."""
        files.write_json(spark, f"{directory}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load a scaler written by :meth:`save`."""
        params = files.read_json(spark, f"{directory}/scaler.json")
        categories = params.pop("categories", None)
        return cls(**params, categories=categories and CategoryDictionary(**categories))

    def _array(self, sql_overrides: Mapping[str, str] | None) -> Column:
        return F.expr(f"array({', '.join(self._formulas(sql_overrides or {}))})")

    def _formulas(self, sql_overrides: Mapping[str, str]) -> list[str]:
        input_exprs = [
            f"({sql_overrides[name]})" if name in sql_overrides else quoted(name)
            for name in self.columns
        ]
        column_params = zip(input_exprs, self.centres, self.spreads, strict=True)
        return [
            f"({expr} - {double_sql(centre)}) / {double_sql(spread)}"
            for expr, centre, spread in column_params
        ]
