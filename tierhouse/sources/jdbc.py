"""Read and overwrite database tables over JDBC, using one connection per Spark partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.names import quoted

_SETTING_PREFIX = "spark.tierhouse.jdbc."


@dataclass(frozen=True)
class SqlDatabase:
    """A SQL database accessed over JDBC.

    ``options`` accepts Spark JDBC options such as ``user`` and ``password``. ``connections`` limits
    concurrent connections, since the database usually has less capacity than the cluster.
    Table names are interpolated into SQL as is, so they can be schema-qualified.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> SqlDatabase | None:
        """The database that ``spark.tierhouse.jdbc.url`` names, or None if that is not set.

        Other ``spark.tierhouse.jdbc.*`` settings become JDBC options.
        """
        options = {
            key.removeprefix(_SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(_SETTING_PREFIX)
        }
        url = options.pop("url", None)
        return cls(url, options) if url else None

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop the table if it exists, recreate it with the schema of ``df`` and load the data.

        Each partition commits independently, so a task retried after its commit inserts duplicate
        rows. :meth:`load` guards against this.
        """
        default_options = {
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
        }
        writer = df.write.format("jdbc").options(**{**default_options, **self.options})
        writer.save(mode="overwrite", url=self.url, dbtable=table)

    def load(self, table: str, df: DataFrame, max_attempts: int = 3) -> int:
        """Overwrite the table and return its row count, retrying if it differs from the source's."""
        expected_count = df.count()
        for _ in range(max_attempts):
            self.replace(table, df)
            if self.row_count(df.sparkSession, table) == expected_count:
                return expected_count
        raise RuntimeError(
            f"{table} does not hold its {expected_count} rows after {max_attempts} loads"
        )

    def load_and_read_back(self, table: str, df: DataFrame, split_by: str) -> DataFrame:
        """Load the table and read it back, evenly range-partitioned on a numeric column."""
        self.load(table, df)
        quantiles = [i / self.connections for i in range(1, self.connections)]
        bounds = (
            df.approxQuantile(quoted(split_by), quantiles, relativeError=0.01)
            if quantiles
            else []
        )
        return self.read(
            df.sparkSession, table, _build_range_predicates(split_by, bounds)
        )

    def read(
        self, spark: SparkSession, table: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table with one partition per SQL condition in ``predicates``.

        Predicate pushdown is disabled because databases differ in how, and whether, they compare
        long text values.
        """
        options = {
            "fetchsize": str(self.batch_size),
            "pushDownPredicate": "false",
            **self.options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=list(predicates) or None, properties=options
        )

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        count_df = self.read(
            spark, f"(SELECT COUNT(*) AS row_total FROM {table}) counted"
        )
        return int(count_df.first()[0])


def _build_range_predicates(column: str, split_points: Sequence[float]) -> list[str]:
    """Build SQL range predicates on a numeric column such that each row matches exactly one."""
    bounds = sorted(set(split_points))
    if not bounds:
        return []
    name = '"' + column.replace('"', '""') + '"'
    inner = [
        f"{name} >= {low:.17E} AND {name} < {high:.17E}"
        for low, high in pairwise(bounds)
    ]
    return [
        f"{name} < {bounds[0]:.17E} OR {name} IS NULL",
        *inner,
        f"{name} >= {bounds[-1]:.17E}",
    ]
