"""Incremental secret scanning, with a ledger table that tracks the content already scanned by each rule version."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from recordmill.llm.secret_rules import DEFAULT_RULES, Rule
from recordmill.llm.texts import sanitize_text
from recordmill.operators.frames import union_by_name
from recordmill.operators.joins import broadcast_if_small, salted_join
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

LEDGER = Table(
    "secret_ledger",
    "One row per content and scan. It holds positions only, never the secrets themselves.",
    {
        "blob": "The SHA-256 of the content.",
        "rules": "The rule versions that this scan applied, whether or not they found anything.",
        "findings": "The spans found, in code points with the end excluded.",
    },
    appendable=True,
)

_FINDINGS_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_SCHEMA}"


def scan_secrets(
    file_versions: DataFrame,
    warehouse: Warehouse,
    keys: Sequence[str],
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan each row's full `text` for secrets and return its `keys`, content hash (`blob`) and `findings`.

    Each row is one version of a file, identified by `keys` (e.g. path and revision). Only the
    (blob, rule version) pairs missing from the warehouse's ledger are scanned, and they are appended
    to it atomically. Their count is reported in the `secret_scan` table. Findings are
    (kind, start, end) structs, sorted by start and then by the order of `rules`.

    A rule that is pending for every blob, as on an initial load or after a rule change, is applied
    map-side, once per blob in each batch, to avoid shuffling the text. For the remaining rules, a join
    selects one representative row per unscanned blob.

    Null text is treated as empty and has no findings. Duplicate rows and rows with null keys are
    preserved. Other columns are ignored. Key columns must not be named `blob` or `findings`.
    """
    hashed_df = file_versions.select(
        struct(*keys).alias("version"),
        sanitize_text().alias("text"),
        xxhash64(*keys).alias("carrier"),
    ).withColumn("blob", unhex(sha2("text", 256)))
    paths_df = materialize(hashed_df.drop("text"))
    blobs_df, metrics = materialize_with_metrics(
        paths_df.groupBy("blob").agg(
            F.min("carrier").alias("carrier"), count("*").alias("paths")
        ),
        blobs=count("*"),
    )

    _scan_unseen(hashed_df, blobs_df, metrics["blobs"], warehouse, rules)

    findings_df = materialize(
        blobs_df.select("blob", "paths").join(
            _current_findings(warehouse, rules), "blob"
        )
    )
    return salted_join(
        paths_df, findings_df, "blob", "paths", "carrier", "left"
    ).select(
        "version.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def _scan_unseen(
    hashed_df: DataFrame,
    blobs_df: DataFrame,
    num_blobs: int,
    warehouse: Warehouse,
    rules: Sequence[Rule],
) -> None:
    applied_versions = array_intersect(
        _rule_versions(rules), flatten(collect_list("rules"))
    )
    seen_df = (
        _read_ledger(warehouse).groupBy("blob").agg(applied_versions.alias("seen"))
    )
    unseen_df, pending_counts = materialize_with_metrics(
        blobs_df.join(seen_df, "blob", "left")
        .filter(size(_pending_rule_versions(rules)) > 0)
        .select("blob", "carrier", "seen"),
        any_rule=count("*"),
        **{
            rule.version: count_if(size(_pending_rule_versions([rule])) > 0)
            for rule in rules
        },
    )
    metrics = {
        "blobs_scanned": pending_counts.pop("any_rule"),
        "pairs_scanned": sum(pending_counts.values()),
    }

    scan_dfs = []
    if full_scan_rules := [
        rule for rule in rules if 0 < pending_counts[rule.version] == num_blobs
    ]:
        scan_dfs.append(
            _build_ledger_rows(
                hashed_df, full_scan_rules, _rule_versions(full_scan_rules)
            )
        )
    if incremental_rules := [
        rule for rule in rules if 0 < pending_counts[rule.version] < num_blobs
    ]:
        pending_df = broadcast_if_small(
            unseen_df.filter(size(_pending_rule_versions(incremental_rules)) > 0)
        )
        scan_dfs.append(
            _build_ledger_rows(
                hashed_df.join(pending_df, ["blob", "carrier"]),
                incremental_rules,
                _pending_rule_versions(incremental_rules),
            )
        )
    if scan_dfs:
        warehouse.append(LEDGER, union_by_name(scan_dfs))
    warehouse.report("secret_scan", "What the latest secret scan had to read.", metrics)


def _pending_rule_versions(rules: Sequence[Rule]) -> Column:
    return array_except(_rule_versions(rules), coalesce("seen", array()))


def _build_ledger_rows(
    hashed_df: DataFrame, rules: Sequence[Rule], pending_col: Column
) -> DataFrame:
    """Return one ledger row per blob, with the findings of the `rules` whose versions are listed in `pending_col`."""
    rules_by_version = {rule.version: rule for rule in rules}
    result_type = pa.list_(
        pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def scan_batch(
        blobs: pa.Array, texts: pa.Array, pending_versions: pa.Array
    ) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        first_occurrences = pc.index_in(blobs, blobs)
        for version, rule in rules_by_version.items():
            pending_rows = pc.list_parent_indices(pending_versions).filter(
                pc.equal(pending_versions.flatten(), version)
            )
            rows = first_occurrences.take(pending_rows).unique()
            # Prefilter with RE2, which cheaply rejects most texts, so Python only extracts spans from the few matches.
            for row in rows.filter(
                pc.match_substring_regex(texts.take(rows), rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (version, *span) for span in rule.spans(texts[row].as_py())
                ]
        return pa.array(findings, result_type).take(first_occurrences)

    findings_col = arrow_udf(scan_batch, _FINDINGS_SCHEMA)("blob", "text", pending_col)
    return hashed_df.select(
        "blob", pending_col.alias("rules"), findings_col.alias("findings")
    ).dropDuplicates(["blob"])


def _current_findings(warehouse: Warehouse, rules: Sequence[Rule]) -> DataFrame:
    """Return (blob, findings) for blobs with at least one finding from the given rule versions, across all scans."""
    spans_df = _read_ledger(warehouse).select("blob", inline("findings"))
    spans_df = spans_df.withColumn(
        "position", array_position(_rule_versions(rules), col("rule")).cast("int")
    )
    sorted_spans = array_sort(collect_set(struct("start", "position", "end")))
    kinds = array(*(lit(rule.kind) for rule in rules))
    findings = transform(
        sorted_spans,
        lambda span: struct(
            element_at(kinds, span["position"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return (
        spans_df.filter("position > 0").groupBy("blob").agg(findings.alias("findings"))
    )


def _read_ledger(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LEDGER, StructType.fromDDL(_LEDGER_SCHEMA))


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return array(*(lit(rule.version) for rule in rules)).cast("array<string>")
