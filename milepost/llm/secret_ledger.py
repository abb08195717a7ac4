"""Incremental secret scanning over a file history.

Each file revision is content-addressed by the SHA-256 of its text (its *blob*), and each rule by a
hash of its definition (its *version*). A ledger records which blobs have been scanned with which
rule versions, along with the findings. A run scans only the pairs missing from the ledger, appends
them atomically, and joins the findings back to all rows. The ledger stores offsets, never the
secrets themselves.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import (
    annotate,
    join_lookup,
    restore_columns,
    replace_spans,
    set_aside,
    text_digest,
)
from milepost.operators.joins import broadcast_if_small
from milepost.settings import BROADCAST_ROWS
from milepost.sources.scratch import (
    OutputPath,
    counted,
    measured,
    release_staged,
    stage,
)
from milepost.sources.snapshots import Append, SnapshotStore

LEDGER_TABLE = "scanned_blobs"

_FINDINGS_SCHEMA = "findings array<struct<rule_version: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Finds non-overlapping ``pattern`` matches whose ``group`` meets length and entropy minimums.

    ``min_entropy`` is in bits per character. The span of a finding is the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group] or ""
            if (
                len(value) >= self.min_length
                and _shannon_entropy(value) >= self.min_entropy
            ):
                yield match.span()


# Credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:\s*[A-Za-z0-9+/=]{16,})*(?:\s*[A-Za-z0-9+/=]{0,15}\s-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
    Rule("bearer", r"Bearer ([\w.~+/=-]+)", group=1, min_length=20, min_entropy=3.5),
)


def scan_history(
    revisions: DataFrame,
    ledger_path: OutputPath = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Add ``findings`` for each row's ``text``, skipping scans already recorded at ``ledger_path``.

    Findings have a ``kind``, ``start`` and ``end`` (code points, end exclusive) and are sorted by
    start and then by the order of ``rules``. Other columns, such as path and revision, are
    unconstrained. A null text has no findings. Findings from retired rule versions remain in the
    ledger but are not reported.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("at least one rule is needed")
    store = SnapshotStore(revisions.sparkSession, ledger_path)
    _scan_unseen(revisions, store, rules)

    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kind = F.get(F.lit([rule.kind for rule in rules]), rule_position - 1)
    finding = F.struct("start", rule_position.alias("place"), kind.alias("kind"), "end")
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(finding)), lambda x: x.dropFields("place")
    )
    blob_findings, n_findings = measured(
        store.read(LEDGER_TABLE)
        .select("blob_id", F.inline("findings"))
        .filter(rule_position > 0)
        .groupBy("blob_id")
        .agg(sorted_findings.alias("findings")),
        F.sum(F.size("findings")),
        keep=stage,
    )
    df = join_lookup(
        revisions, text_digest(), broadcast_if_small(blob_findings, n_findings or 0)
    )
    return df.withColumn("findings", F.coalesce("findings", F.array()))


def redact_secrets(
    docs: DataFrame,
    ledger_path: OutputPath = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each finding with ``replacement``, returning documents without findings unchanged."""

    def redact(text: str | None, findings: list[dict]) -> str | None:
        spans = [(finding["start"], finding["end"]) for finding in findings]
        return replace_spans(text, spans, replacement) if spans else text

    def redact_batch(texts: pa.Array, findings: pa.Array) -> dict:
        return {"text": list(map(redact, texts.to_pylist(), findings.to_pylist()))}

    scanned = scan_history(set_aside(docs, "text"), ledger_path, rules)
    return restore_columns(
        annotate(scanned, redact_batch, "text string", "findings"), docs
    )


def _scan_unseen(revisions: DataFrame, store: SnapshotStore, rules: list[Rule]) -> None:
    """Scan blobs with any rule versions not yet applied, appending one ledger row per such blob."""
    rules_by_version = {rule.version: rule for rule in rules}
    required = F.lit(list(rules_by_version))
    blobs = revisions.select(text_digest().alias("blob_id"), "text")

    pending = blobs.select("blob_id").distinct().withColumn("rule_versions", required)
    if LEDGER_TABLE in store:
        applied = F.flatten(F.collect_list("rule_versions")).alias("met")
        pending = (
            pending.join(
                store.read(LEDGER_TABLE).groupBy("blob_id").agg(applied),
                "blob_id",
                "left",
            )
            .withColumn(
                "rule_versions", F.array_except(required, F.coalesce("met", F.array()))
            )
            .filter("size(rule_versions) > 0")
            .drop("met")
        )
    pending, n_pending = counted(pending, keep=stage)
    if n_pending <= BROADCAST_ROWS.get(revisions.sparkSession):
        # Prefilter with a broadcast semi-join to avoid shuffling texts that need no scan.
        pending_hashes = F.broadcast(
            pending.select(F.xxhash64("blob_id").alias("mark"))
        )
        blobs = blobs.join(
            pending_hashes, F.xxhash64("blob_id") == F.col("mark"), "left_semi"
        )

    def scan_text(text: str | None, rule_versions: list[str]) -> list[tuple]:
        return [
            (version, *span)
            for version in rule_versions
            for span in rules_by_version[version].spans(text or "")
        ]

    def scan_batch(texts: pa.Array, rule_versions: pa.Array) -> dict:
        return {
            "findings": list(
                map(scan_text, texts.to_pylist(), rule_versions.to_pylist())
            )
        }

    unscanned = blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")
    scanned = annotate(unscanned, scan_batch, _FINDINGS_SCHEMA, "rule_versions").drop(
        "text"
    )
    store.publish({LEDGER_TABLE: Append(scanned)})
    release_staged(pending)


def _shannon_entropy(value: str) -> float:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return sum(p * math.log2(1 / p) for p in probabilities)
