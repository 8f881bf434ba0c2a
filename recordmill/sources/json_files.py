"""Read files that each contain a single JSON document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, expr, regexp_replace
from pyspark.sql.streaming import DataStreamReader

from recordmill.functions.documents import parse_json_document
from recordmill.operators.frames import with_columns_once
from recordmill.sources.folders import Folder


def read_json_texts(
    reader: DataFrameReader | DataStreamReader,
    folder: Folder,
    paths: str | Sequence[str],
) -> DataFrame:
    """Return (file_path, landed_at, file_text) for the plain or gzipped JSON files at `paths` under `folder`."""
    options = {
        "wholetext": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.{json,geojson}{,.gz}",
    }
    mtime_micros = "unix_micros(_metadata.file_modification_time)"
    return reader.text(paths, **options).select(
        folder.scanned_file().alias("file_path"),
        expr(
            f"timestampadd(MICROSECOND, {mtime_micros}, TIMESTAMP_NTZ '1970-01-01')"
        ).alias("landed_at"),
        regexp_replace("value", "\\A\N{BYTE ORDER MARK}", "").alias("file_text"),
    )


def parse_documents(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse `file_text` with `schema` and return (file_path, landed_at, document), dropping files with invalid JSON."""
    parsed_df = with_columns_once(
        files_df, document=parse_json_document("file_text", schema)
    )
    return parsed_df.filter(col("document").isNotNull()).select(
        "file_path", "landed_at", "document"
    )
