"""The definition of a published table, and the data quality audit that enforces its constraints."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from recordmill.errors import DataQualityError
from recordmill.functions.expressions import any_of, total
from recordmill.operators.frames import union_by_name
from recordmill.operators.quality import check_foreign_key

# The extra partition column of appendable tables.
LOAD_ID = "load_id"

# Options for a lossless CSV round trip: preserve whitespace and line breaks, and distinguish empty strings from null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True, eq=False)
class Table:
    """The metadata, constraints and storage layout of a published table.

    `columns` maps column names to descriptions. `references` lists parent tables; each foreign key uses
    the same column names as the parent's primary key. Keys and `required` (non-null) columns are validated
    on every write. If `counted` is set, the row count observed during the write must match the count read back.
    If `gathered` is false, rows are not shuffled by `partition_by`, and each task writes one file per partition.
    """

    name: str
    description: str
    columns: Mapping[str, str] = field(default_factory=dict)
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: tuple[Table, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    appendable: bool = False
    counted: bool = False
    format: str = "parquet"
    gathered: bool = True

    @property
    def options(self) -> dict[str, str]:
        return _CSV_OPTIONS if self.format == "csv" else {}

    def audit(
        self,
        df: DataFrame,
        read_table: Callable[[Table], DataFrame],
        expected_rows: int | None = None,
    ) -> None:
        """Raise `DataQualityError` if `df` violates a constraint. `read_table` loads a referenced table."""
        has_table_checks = (
            self.primary_key or self.required or expected_rows is not None
        )
        checks = [self._own_checks(df, expected_rows)] if has_table_checks else []
        for parent in self.references:
            check_name = f"rows without a match in {parent.name}"
            fk_check = check_foreign_key(
                check_name, df, parent.primary_key, read_table(parent)
            )
            checks.append(
                fk_check.selectExpr("constraint_name AS problem", "bad_rows AS count")
            )
        results = union_by_name(checks).collect() if checks else []
        if failures := [
            f"{check_name} {count}" for check_name, count in results if count
        ]:
            raise DataQualityError(
                f"Table {self.name} was not published: {'; '.join(failures)}"
            )

    def _own_checks(self, df: DataFrame, expected_rows: int | None) -> DataFrame:
        """Return (problem, count) for the primary key, not-null and row count checks, using a single scan."""
        null_counts = {
            f"rows without {name}": count_if(col(name).isNull())
            for name in self.required
        }
        per_key = df.groupBy(*self.primary_key).agg(
            F.count("*").alias("_rows"),
            *(count.alias(check_name) for check_name, count in null_counts.items()),
        )
        counts = {check_name: total(check_name) for check_name in null_counts}
        if self.primary_key:
            violates_key = any_of(
                [col("_rows") > 1, *(col(name).isNull() for name in self.primary_key)]
            )
            counts["rows that break the primary key"] = total(
                when(violates_key, col("_rows"))
            )
        if expected_rows is not None:
            counts["rows gained in writing"] = total("_rows") - expected_rows
        totals = per_key.agg(
            *(count.alias(check_name) for check_name, count in counts.items())
        )
        return totals.unpivot([], list(counts), "problem", "count")
