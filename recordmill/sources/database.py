"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from recordmill.scratch import runs_in_one_process

URL_SETTING = "spark.recordmill.jdbc.url"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the concurrent connection limit and the number of rows per batch."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 1000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Return the database configured in `spark.recordmill.jdbc.url`.

        In local mode, the default is an in-memory Derby database, which is bundled
        with Spark, opens no port, and is visible only to the current process.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(url)
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach"
            )
        # Stop Derby from writing a log file to the working directory; its errors are still raised as exceptions.
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:recordmill;create=true")

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Recreate the table with the schema of `rows`, and insert them in batches."""
        writer = rows.write.options(
            batchsize=self.batch_size, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, name, mode="overwrite", properties=dict(self.properties))

    def read_table(
        self, spark: SparkSession, name: str, split_on: str, bounds: tuple[int, int]
    ) -> DataFrame:
        """Read a table in parallel, partitioned on an integer column. `bounds` set the stride and do not filter rows."""
        lower_bound, upper_bound = bounds
        return spark.read.options(
            preferTimestampNTZ=True, fetchsize=self.batch_size
        ).jdbc(
            self.url,
            name,
            split_on,
            lower_bound,
            upper_bound,
            self.max_connections,
            properties=dict(self.properties),
        )
