"""Loading the shop tables into one bundle of DataFrames.

``load_shop`` reads the ten tables of a shop export (one Parquet file or folder per
table) with their declared schemas.  Nothing is read eagerly: each table is a lazy scan,
so column pruning and filter pushdown reach the Parquet reader for whatever a report
needs.

Order positions may be delivered twice (identical rows sharing an id).  Every report
counts a position once, so ``Shop.positions`` is the de-duplicated view; a curated
export written by the ingest job is already unique, and ``curated=True`` skips the
de-duplication shuffle for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storelens.plans.storage import join_path
from storelens.sources import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, asked of the store that the path belongs to."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """Path of table ``name`` under ``source``: ``name.parquet`` if present, else ``name``.

    The rule is the same on every store, so tables written by one job are found by the next.
    """
    with_suffix = join_path(source, f"{name}.parquet")
    return with_suffix if path_exists(spark, with_suffix) else join_path(source, name)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Lazy scan of one shop table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(spark, source, name))


def unique_positions(raw_positions: DataFrame) -> DataFrame:
    """One row per position id (rows sharing an id are identical deliveries)."""
    return raw_positions.dropDuplicates(["id"])


@dataclass(frozen=True)
class Shop:
    """The ten shop tables as DataFrames.

    ``positions`` holds one row per position id; ``raw_positions`` is the table as
    delivered, repeated rows included.
    """

    orders: DataFrame
    raw_positions: DataFrame
    products: DataFrame
    articles: DataFrame
    stock: DataFrame
    labels: DataFrame
    sizes: DataFrame
    colors: DataFrame
    shoppers: DataFrame
    addresses: DataFrame
    curated: bool = False

    @property
    def positions(self) -> DataFrame:
        if self.curated:
            return self.raw_positions
        return unique_positions(self.raw_positions)

    def once(self, positions: DataFrame, key: str = "id") -> DataFrame:
        """One row per position for rows picked from ``raw_positions``.

        Repeated deliveries are identical, so picking rows first gives the same result and
        leaves fewer rows to shuffle.
        """
        return positions if self.curated else positions.dropDuplicates([key])

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def table(self, name: str) -> DataFrame:
        """Table by its export name (``shop_order``, ``order_positions``, ...)."""
        return {
            "shop_order": self.orders,
            "order_positions": self.raw_positions,
            "products": self.products,
            "articles": self.articles,
            "stock": self.stock,
            "brand_labels": self.labels,
            "sizes": self.sizes,
            "colors": self.colors,
            "shoppers": self.shoppers,
            "addresses": self.addresses,
        }[name]


def shop_from_tables(tables: dict[str, DataFrame], curated: bool = False) -> Shop:
    """Bundle already-built DataFrames keyed by export table name."""
    return Shop(
        orders=tables["shop_order"],
        raw_positions=tables["order_positions"],
        products=tables["products"],
        articles=tables["articles"],
        stock=tables["stock"],
        labels=tables["brand_labels"],
        sizes=tables["sizes"],
        colors=tables["colors"],
        shoppers=tables["shoppers"],
        addresses=tables["addresses"],
        curated=curated,
    )


def load_shop(spark: SparkSession, source: str, curated: bool = False) -> Shop:
    """Lazy scans of all ten tables under ``source``.

    ``curated=True`` declares that ``order_positions`` already holds one row per id
    (as written by the ingest job), which saves one shuffle per report.
    """
    return shop_from_tables(
        {name: read_table(spark, source, name) for name in schemas.TABLES}, curated=curated
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str = "id",
    lower_bound: int = 0,
    upper_bound: int = 0,
    num_partitions: int = 1,
    db_table: str | None = None,
) -> DataFrame:
    """Read one shop table straight from the operational database over JDBC.

    ``name`` selects the declared schema (``shop_order``, ...); ``db_table`` is the table
    name in the database when it differs (for example ``shop."order"``).

    Large tables should be split on their id column (``num_partitions`` > 1 with the id
    range) so that the database is read by many tasks in parallel.  The result is cast
    to the declared schema so the rest of the library sees the same types as for Parquet.
    """
    from pyspark.sql import functions as F

    table = db_table or name
    if num_partitions > 1:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    schema = schemas.TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
