"""Incremental secret scanning, backed by a ledger of completed scans. Runs entirely in the JVM.

Each text is a *blob*, addressed by its SHA-256, and each rule has a version derived from its definition. The ledger
records the (blob, rule version) pairs already scanned and their findings. A run scans only the missing pairs, then
joins the findings back to every path and revision containing the blob. Duplicates are therefore scanned once, a new
revision scans only its new texts, and changing a rule reruns only that rule. The ledger stores offsets, never secrets.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from marquee.llm.corpus import sanitized_text, join_results
from marquee.sources.outputs import Outputs, Table
from marquee.sources.scratch import materialize, materialized, releasing_copies

REDACTED = "[REDACTED]"

_FINDING_TYPE = (
    "struct<start: int, end: int, kind: string, first_byte: int, end_byte: int>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    Matches whose capture `group` is shorter than `min_length` are dropped. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Additional standard credential formats: PEM private keys, JSON web tokens, passwords in URLs and bearer tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}+=*"),
)


def blob_hash() -> Column:
    """Return the SHA-256 digest of a row's text."""
    return unhex(sha2(sanitized_text(), 256))


def _match_rule(rule: Rule) -> Column:
    """Return the lengths of each match and its preceding gap in a pending blob, or null if nothing matches."""
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("checked"),
        split(text, pattern, -1).alias("gap"),
    )

    def measure_match(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("nth"),
            (length(match["checked"]) >= rule.min_length).alias("passed"),
            length(match["match"]).alias("chars"),
            length(match["gap"]).alias("gap_chars"),
            octet_length(match["match"]).alias("bytes"),
            octet_length(match["gap"]).alias("gap_bytes"),
        )

    return when(
        array_contains("versions", rule.version) & text.rlike(rule.pattern),
        transform(matches, measure_match),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the findings for each blob that has any.

    Offsets are running sums of gap and match lengths, so the cost is linear in the text length.
    """
    matches = blobs.select(
        "blob", inline(flatten(array_compact(array(*map(_match_rule, rules)))))
    )
    running_window = (
        Window.partitionBy("blob", "version")
        .orderBy("nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumns(
        {
            "end": F.sum(col("gap_chars") + col("chars"))
            .over(running_window)
            .cast("int"),
            "end_byte": F.sum(col("gap_bytes") + col("bytes"))
            .over(running_window)
            .cast("int"),
        }
    )
    start = col("end") - col("chars")
    first_byte = col("end_byte") - col("bytes")
    finding = struct(
        "version",
        start.alias("start"),
        "end",
        first_byte.alias("first_byte"),
        "end_byte",
    )
    return (
        with_offsets.where("passed")
        .groupBy("blob")
        .agg(collect_list(finding).alias("findings"))
    )


def _get_pending_blobs(
    docs: DataFrame, rules: Sequence[Rule], ledger: Table
) -> DataFrame:
    """Return the blobs that need scanning, each with the rule versions not yet applied to it."""
    versions = lit([rule.version for rule in rules])
    blobs = docs.select(blob_hash().alias("blob")).distinct()
    if not ledger.exists():
        return blobs.withColumn("versions", versions)
    scanned = (
        ledger.read()
        .groupBy("blob")
        .agg(flatten(collect_list("versions")).alias("seen"))
    )
    pending = coalesce(array_except(versions, "seen"), versions)
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", pending.alias("versions"))
        .where(size("versions") > 0)
    )


@releasing_copies()
def update_ledger(docs: DataFrame, rules: Sequence[Rule], ledger: Table) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results atomically.

    Returns the new entries: `blob`, the rule `versions` just applied, and `findings` (null if there are none).
    """
    pending = materialize(_get_pending_blobs(docs, rules, ledger))
    texts = docs.groupBy(blob_hash().alias("blob")).agg(
        F.max(sanitized_text()).alias("text")
    )
    # When few blobs are pending, Spark pushes the semi join below the aggregation, so only their texts are shuffled.
    blobs = texts.join(pending, "blob", "left_semi").join(pending, "blob")
    return ledger.append(
        pending.join(materialize(_scan_blobs(blobs, rules)), "blob", "left")
    )


@materialized
def _get_current_findings(rules: Sequence[Rule], ledger: Table) -> DataFrame:
    """Read the ledger's findings for the given rules, grouped by blob and sorted by start offset, then rule order."""
    rule_pos = array_position(
        lit([rule.version for rule in rules]), col("version")
    ).cast("int")
    findings = (
        ledger.read()
        .select("blob", inline("findings"))
        .withColumn("rule", rule_pos)
        .where(col("rule") > 0)
    )
    kind = element_at(lit([rule.kind for rule in rules]), col("rule")).alias("kind")
    entry = struct(
        "start",
        "rule",
        struct("start", "end", kind, "first_byte", "end_byte").alias("finding"),
    )
    sorted_findings = sort_array(collect_set(entry))["finding"]
    return findings.groupBy(col("blob").alias("key")).agg(
        sorted_findings.alias("findings")
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, ledger: Table | None = None
) -> DataFrame:
    """Scan the `text` column for secrets and add `findings`, for example across all file or document revisions.

    A finding has its rule's `kind` and the zero-based, end-exclusive span of the match: `start` and `end` in code
    points, `first_byte` and `end_byte` in UTF-8 bytes. Findings are sorted by start, then by rule, and findings from
    different rules may overlap. Null or empty text has none. Results depend only on the text, so duplicate rows and
    rows with null or duplicate ids all get their findings. Reuse a `ledger` to scan incrementally; if omitted, a new
    ledger is created and kept for the lifetime of the application.
    """
    rules = tuple(dict.fromkeys(rules))
    if not rules:
        raise ValueError("There must be at least one rule")
    ledger = ledger or Outputs(docs.sparkSession).table("secret_ledger")
    update_ledger(docs, rules, ledger)
    joined = join_results(docs, blob_hash(), _get_current_findings(rules, ledger))
    return joined.withColumn(
        "findings", coalesce("findings", array().cast(f"array<{_FINDING_TYPE}>"))
    )


def redact_text(findings: Column, marker: str = REDACTED) -> Column:
    """Replace findings in the text with `marker`, merging adjacent or overlapping spans. Null text stays null."""

    def redact_bytes(data: Column) -> Column:
        # With starts and ends sorted independently, each unredacted gap lies between an end and the next start.
        ends = array_prepend(sort_array(findings["end_byte"]), 0)
        starts = array_append(sort_array(findings["first_byte"]), length(data))
        gaps = zip_with(
            ends,
            starts,
            lambda end, start: data.substr(end + 1, start - end).cast("string"),
        )
        segments = F.filter(
            gaps,
            lambda gap, index: (gap != "") | (index == 0) | (index == size(findings)),
        )
        return array_join(segments, marker)

    # The one-element array makes Spark convert the text to bytes once, not once per finding.
    redacted = transform(array(sanitized_text().cast("binary")), redact_bytes)[0]
    return when(size(findings) > 0, redacted).otherwise(col("text"))
