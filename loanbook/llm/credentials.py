"""Scan for secrets and link the parts of each credential, using only built-in Spark functions.

A usable credential consists of a secret plus an access identifier or an endpoint. Strong
(high-confidence) matches are always reported. Weak matches, such as a username, a URL or an
opaque string, are common in harmless text, so they are reported only when an interval join
finds a complementary part nearby in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.frames import (
    join_with_defaults,
    text_digest,
    extract_matches,
    integer_divide,
    coerce_text,
)
from loanbook.sources.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 300


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one kind of credential part. Matches that fail the ``requires`` regex are dropped, not retried."""

    kind: str
    role: str
    pattern: str
    requires: str = ""
    weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""[^\s"',;<>]"""

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        requires=r"""^[^:=]*[:=]\x20*["']?[^"'\x20]{6}""",
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}"),
    CredentialPattern(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        requires=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialPattern(
        "passcode",
        SECRET,
        rf"(?i)p(?<![a-z]p)(assphrase|asscode|assword|ass|wd|in){_ASSIGNMENT}{_VALUE}{{4,}}",
        weak=True,
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(_?name)?|login|uid|account|(client|app|key)_?id){_ASSIGNMENT}{_VALUE}{{2,}}",
        weak=True,
    ),
    CredentialPattern(
        "url", ENDPOINT, rf"(?i)(?<![a-z])[a-z][a-z0-9+]{{1,15}}://{_VALUE}+", weak=True
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(_?name)?|server|endpoint){_ASSIGNMENT}[a-z0-9.-]{{3,}}+(?!://)",
        weak=True,
    ),
)
# A scope ends at a blank line, a [section] header or a horizontal rule (---).
_SCOPE_BREAK = CredentialPattern(
    "break",
    "break",
    r"\n[\x20\t\r]*+(?:\[[^\]\n]{1,80}\]|-{3,}+)?[\x20\t\r]*+(?=\n)",
    weak=True,
)


def scan_credentials(
    documents: DataFrame,
    text: str = "text",
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add each text's ``secret_spans`` and the ``credentials`` that they form.

    A span has a ``kind``, ``start`` and ``end``, as zero-based, end-exclusive code point offsets. Spans are
    sorted by start, then by the order of ``parts``. A credential is a ``secret`` span with the nearest
    ``identifier`` and ``endpoint``, one of which may be null. Parts are linked if they share a scope,
    don't overlap and are at most ``reach`` characters apart. Ties go to the earlier part.

    Null and empty texts get empty arrays. Only the text column is read, so duplicate rows get identical
    results and other columns may hold anything. Empty input returns no rows.
    """
    candidates_df = materialize(_find_candidate_parts(documents, text, parts))
    strong_df = candidates_df.filter(~F.col("weak")).select("digest", "part")
    reported_df = strong_df.unionByName(
        _pair_nearby_parts(candidates_df, reach), allowMissingColumns=True
    )

    def nearest_partner(role: str) -> Column:
        sort_key = F.when(F.col("partner.role") == role, F.struct("gap", "partner"))
        return F.min(sort_key)["partner"].alias(role)

    def to_span(part: Column) -> Column:
        return F.when(
            part.isNotNull(),
            F.struct(*(part[name].alias(name) for name in ("kind", "start", "end"))),
        )

    def is_credential(entry: Column) -> Column:
        return (entry.part.role == SECRET) & F.coalesce(
            entry.identifier, entry.endpoint
        ).isNotNull()

    def to_credential(entry: Column) -> Column:
        partners = (to_span(entry[role]).alias(role) for role in (IDENTIFIER, ENDPOINT))
        return F.struct(to_span(entry.part).alias(SECRET), *partners)

    findings_df = (
        reported_df.groupBy("digest", "part")
        .agg(nearest_partner(IDENTIFIER), nearest_partner(ENDPOINT))
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("part", IDENTIFIER, ENDPOINT))).alias(
                "entries"
            )
        )
        .select(
            "digest",
            F.transform("entries", lambda entry: to_span(entry.part)).alias(
                "secret_spans"
            ),
            F.transform(F.filter("entries", is_credential), to_credential).alias(
                "credentials"
            ),
        )
    )
    return join_with_defaults(
        documents,
        text_digest(text),
        findings_df,
        secret_spans=F.array(),
        credentials=F.array(),
    )


def _find_candidate_parts(
    documents: DataFrame, text: str, parts: Sequence[CredentialPattern]
) -> DataFrame:
    """Find candidate parts and their scopes in each distinct text, dropping weak matches inside a strong match."""
    content = F.col("content")
    # A text with no secret and no strong match has nothing to report, so it can be skipped.
    may_have_findings = reduce(
        or_,
        (
            content.rlike(part.pattern)
            for part in parts
            if part.role == SECRET or not part.weak
        ),
    )
    matches_by_kind = F.array(
        *(
            _extract_matches_with_lengths(content, part, rank)
            for rank, part in enumerate([*parts, _SCOPE_BREAK])
        )
    )
    matches_df = (
        documents.select(coerce_text(text).alias("content"))
        .filter(may_have_findings)
        .select(text_digest("content").alias("digest"), matches_by_kind.alias("kinds"))
        .dropDuplicates(["digest"])
        .select("digest", F.inline("kinds"))
        .select(
            "digest",
            "rank",
            "kind",
            "role",
            "weak",
            F.posexplode("matches").alias("number", "match"),
        )
    )
    # No built-in function returns all match offsets, so derive them from a running sum of gap and match lengths.
    kind_window = (
        Window.partitionBy("digest", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans_df = (
        matches_df.withColumn(
            "end", F.sum(F.col("match.gap") + F.col("match.length")).over(kind_window)
        )
        .withColumn("start", F.col("end") - F.col("match.length"))
        .filter("match.passes")
    )
    document_window = (
        Window.partitionBy("digest")
        .orderBy("start", "weak", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_break = F.col("role") == _SCOPE_BREAK.role
    max_strong_end = F.max(F.when(F.col("weak"), 0).otherwise(F.col("end"))).over(
        document_window
    )
    return (
        spans_df.withColumns(
            {
                "scope": F.count_if(is_break).over(document_window),
                "sure_until": max_strong_end,
            }
        )
        .filter(~is_break & (~F.col("weak") | (F.col("end") > F.col("sure_until"))))
        .select(
            "digest",
            "scope",
            "weak",
            F.struct("start", "rank", "end", "kind", "role").alias("part"),
        )
    )


def _extract_matches_with_lengths(
    content: Column, part: CredentialPattern, rank: int
) -> Column:
    def measure_match(match: Column, gap: Column) -> Column:
        is_valid = match.rlike(part.requires).alias("passes")
        return F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("length"), is_valid
        )

    metadata = {"rank": rank, "kind": part.kind, "role": part.role, "weak": part.weak}
    matches = F.zip_with(
        extract_matches(content, part.pattern),
        F.split(content, part.pattern),
        measure_match,
    )
    return F.struct(
        *(F.lit(value).alias(name) for name, value in metadata.items()),
        matches.alias("matches"),
    )


def _pair_nearby_parts(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Pair each ``part`` with every complementary ``partner`` within ``reach``, and add the ``gap`` between them.

    This is a binned range join. Offsets are binned by the maximum distance, so each part probes
    only two bins regardless of how many parts the text contains.
    """
    end_bin, start_bin = (
        integer_divide(F.col("part")[field], reach + 1) for field in ("end", "start")
    )
    probe_bin = F.explode(F.array(end_bin, end_bin + 1))
    earlier_df = candidates_df.select(
        "digest", "scope", F.col("part").alias("earlier"), probe_bin.alias("cell")
    )
    later_df = candidates_df.select(
        "digest", "scope", F.col("part").alias("later"), start_bin.alias("cell")
    )
    gap = F.col("later.start") - F.col("earlier.end")
    is_complementary = (F.col("earlier.role") == SECRET) != (
        F.col("later.role") == SECRET
    )

    def directed_pair(part_col: str, partner_col: str) -> Column:
        return F.struct(
            F.col(part_col).alias("part"),
            F.col(partner_col).alias("partner"),
            gap.alias("gap"),
        )

    pairs_df = earlier_df.join(later_df, ["digest", "scope", "cell"]).filter(
        gap.between(0, reach) & is_complementary
    )
    return pairs_df.select(
        "digest",
        F.inline(
            F.array(
                directed_pair("earlier", "later"), directed_pair("later", "earlier")
            )
        ),
    )
