"""Wide tables with one column per category, for tools that do not support long format."""

import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal, create_literal_df, evaluate_once
from areascope.runtime import collect_bounded

# Neither Spark nor downstream Parquet readers handle tables much wider than this.
MAX_COLUMNS = 20_000
_MAX_NAME_LENGTH = 60


@dataclass(frozen=True)
class Vocabulary:
    """The distinct categories in code point order."""

    categories: list[str]

    @classmethod
    def of(cls, df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the `category` column."""
        rows = collect_bounded(
            df.select("category").dropna().distinct(),
            MAX_COLUMNS,
            "categories for a wide table",
        )
        return cls(sorted(row.category for row in rows))

    @property
    def columns(self) -> list[str]:
        """A readable ASCII column name per category, prefixed with its position to guarantee uniqueness."""
        names = []
        for position, category in enumerate(self.categories):
            ascii_name = (
                unicodedata.normalize("NFKD", category)
                .encode("ascii", "ignore")
                .decode()
                .lower()
            )
            names.append(
                "_".join([f"c{position}", *re.findall("[a-z0-9]+", ascii_name)])[
                    :_MAX_NAME_LENGTH
                ]
            )
        return names

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table mapping each category to its column number and name."""
        entries = zip(self.categories, range(len(self.categories)), self.columns)
        return create_literal_df(
            spark, entries, "category string, column_no int, column_name string"
        )

    def indicators(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the keys and the one-hot encoded category. A null or unknown category gives all zeros."""
        indexed = df.select(*keys, self._position(F.col("category")).alias("_position"))
        return indexed.selectExpr(
            *keys,
            *[
                f"int(_position <=> {i}) AS {name}"
                for i, name in enumerate(self.columns)
            ],
        )

    def shares(self, mixes: DataFrame, *keys: str) -> DataFrame:
        """Return the keys and one share column per category, filling absent categories with 0."""
        sparse = mixes.withColumn(
            "_mix",
            evaluate_once(
                F.map_from_arrays(F.transform("categories", self._position), "shares")
            ),
        )
        dense = F.expr(
            f"transform(array_repeat(0D, {len(self.categories)}), (zero, i) -> coalesce(_mix[i], zero))"
        )
        columns = [f"get(_dense, {i}) AS {name}" for i, name in enumerate(self.columns)]
        return sparse.withColumn("_dense", dense).selectExpr(*keys, *columns)

    def as_array(self, element_type: str) -> Column:
        """Combine the category columns of a wide table into an array, in vocabulary order."""
        return F.expr(
            f"cast(array({', '.join(self.columns)}) AS array<{element_type}>)"
        )

    def _position(self, category: Column) -> Column:
        return (
            F.array_position(nested_literal(self.categories, "array<string>"), category)
            - 1
        ).cast("int")
