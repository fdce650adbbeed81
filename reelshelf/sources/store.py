"""The normalised catalog: a titles table, four name lookup tables and four link tables joining them to titles."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from reelshelf.catalog import (
    ATTRIBUTES,
    COUNTRY,
    GENRE,
    STORE_SCHEMAS,
    UNKNOWN,
    MultiValuedAttribute,
)
from reelshelf.functions.formulas import literal
from reelshelf.sources.tables import TableFolder

# These attributes have small, fixed lookup tables, which Spark broadcasts.
_LOW_CARDINALITY_ATTRIBUTES = (GENRE, COUNTRY)
_PLACEHOLDER_PARTS = 1_024


class Store:
    """The nine catalog tables, loaded lazily. If ``bucketed``, titles and their links are co-partitioned."""

    def __init__(self, load_table: Callable[[str], DataFrame], bucketed: bool = False):
        self.table = cache(load_table)
        self.bucketed = bucketed

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Store":
        """Create a store from a mapping of table names to DataFrames."""
        return cls(tables.__getitem__)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Store":
        folder = TableFolder(spark, path)
        return cls(
            lambda name: folder.read(name, STORE_SCHEMAS[name]),
            bool(folder.read_note("titles.buckets")),
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> "Store":
        """Return a copy of this store with the given tables replaced."""
        return Store(
            lambda name: tables[name] if name in tables else self.table(name),
            self.bucketed,
        )

    def by_title(self, df: DataFrame) -> DataFrame:
        """Partition rows derived from this store's links by ``show_id``, so later steps can reuse the partitioning."""
        return df if self.bucketed else df.repartition("show_id")

    def with_distinct_links(self) -> "Store":
        """Return a copy of this store with deduplicated link tables."""
        return self.replace(
            {
                attr.link_table: self.by_title(self.links(attr)).distinct()
                for attr in ATTRIBUTES
            }
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STORE_SCHEMAS}

    def register_views(self) -> None:
        """Register each of the nine tables as a temporary view for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    @property
    def titles(self) -> DataFrame:
        return self.table("titles")

    def names(
        self, attribute: MultiValuedAttribute, known_only: bool = False
    ) -> DataFrame:
        """Return the attribute's ids and names, optionally excluding the placeholder for a missing list."""
        names_df = self.table(attribute.name_table)
        return (
            names_df.filter(f"{attribute.name_column} != {literal(UNKNOWN)}")
            if known_only
            else names_df
        )

    def links(self, attribute: MultiValuedAttribute) -> DataFrame:
        return self.table(attribute.link_table)

    def links_with_names(
        self,
        attribute: MultiValuedAttribute,
        how: str = "inner",
        known_only: bool = False,
    ) -> DataFrame:
        """Join the links to the names on the attribute id. The linked titles need not exist.

        Links to people are heavily skewed towards the placeholder id. Those links are filtered out before the shuffle
        if ``known_only`` is set, and salted otherwise. Adaptive query execution handles any other skewed key.
        """
        links_df = self.links(attribute)
        names_df = self.names(attribute, known_only)
        join_key = attribute.id_column
        if attribute in _LOW_CARDINALITY_ATTRIBUTES:
            return links_df.join(names_df, join_key, how)
        is_placeholder = f"{attribute.name_column} = {literal(UNKNOWN)}"
        placeholder_id = (
            self.names(attribute).filter(is_placeholder).agg(F.min(join_key)).scalar()
        )
        is_placeholder_link = col(join_key).eqNullSafe(placeholder_id)
        if known_only:
            return links_df.filter(~is_placeholder_link).join(names_df, join_key, how)
        salt = when(
            is_placeholder_link, pmod(F.hash("show_id"), lit(_PLACEHOLDER_PARTS))
        ).otherwise(0)
        explode_salts_expr = f"explode(sequence(0, if({is_placeholder}, {_PLACEHOLDER_PARTS - 1}, 0))) AS part"
        return (
            links_df.withColumn("part", salt)
            .join(names_df.selectExpr("*", explode_salts_expr), [join_key, "part"], how)
            .drop("part")
        )

    def named_links(
        self, attribute: MultiValuedAttribute, known_only: bool = False
    ) -> DataFrame:
        """Return the ``show_id`` and name of each link with a matching name row. The linked title need not exist."""
        return self.links_with_names(attribute, known_only=known_only).select(
            "show_id", attribute.name_column
        )

    def tags(
        self, attribute: MultiValuedAttribute, known_only: bool = False
    ) -> DataFrame:
        """Return ``named_links`` deduplicated by title and name, even if a link is repeated or two ids share a name.

        The result is partitioned by ``show_id``, so deduplication and later joins on that key share one shuffle.
        """
        return self.by_title(self.named_links(attribute, known_only)).distinct()
