"""Secret scanning that separates credentials from examples by ownership, using only built-in Spark functions.

A regex cannot distinguish a leaked key from one in a tutorial, but corpus frequency can: a real credential tends to
have one owner, while an example is widely copied. Candidates are compared by SHA-256, so the aggregated counts
contain no plaintext secrets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    get,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from matinee.llm.substrings import substrings
from matinee.operators.skew import join_dimension
from matinee.workspace import materialize, release

REDACTED = "[REDACTED]"

_PLACEHOLDER = r"(?i)example|placeholder|change_?me|dummy|^your|^(.)\1*+$"


def _looks_random(value: Column) -> Column:
    """Check that uppercase, lowercase and digits all occur and alternate more often than in a typical identifier."""
    n_runs = regexp_count(value, lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+"))
    return (
        value.rlike("[A-Z]")
        & value.rlike("[a-z]")
        & value.rlike("[0-9]")
        & (3 * n_runs >= length(value))
    )


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects the leftmost, non-overlapping matches of ``pattern`` whose value passes ``plausible``.

    The value is capture group ``group``, which must end where the match ends. A ``weak`` rule has a low-confidence
    pattern, so its matches are reported only when the corpus-wide verdict is that they are credentials.
    """

    name: str
    pattern: str
    group: int = 0
    plausible: Callable[[Column], Column] = isnotnull
    weak: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        plausible=lambda value: length(value) >= 6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)(?=-----END)",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    SecretRule("opaque", "[A-Za-z0-9_-]{24,}", plausible=_looks_random, weak=True),
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans document ``text`` for secrets. ``repository`` and ``owner`` are the names of the ownership columns.

    Each candidate gets one of four verdicts. It is an ``example`` if it appears in at least
    ``example_repositories`` repositories across at least ``example_owners`` owners, and otherwise a ``placeholder``
    if it matches the placeholder pattern. The rest are credentials: ``shared`` with multiple owners, else ``live``.

    Null or empty text has no candidates. Null owners are not counted, and an owner's null repositories count as
    one. Each row is scanned independently, and duplicate rows do not affect the counts. Other columns are ignored,
    and empty input gives empty output.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and its ``secrets``, sorted by start offset and then ``SECRET_RULES`` order.

        Each secret has its match's ``start`` and ``end`` and its ``value_start`` (zero-based code point offsets, end
        exclusive), plus ``kind``, ``value_sha256``, ``n_repositories``, ``n_owners`` and ``verdict``.
        """
        return self._with_secrets(docs, struct("doc_id")).select(
            "row.doc_id", "secrets"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all rows with each credential value in ``text`` replaced by ``REDACTED``. Null text stays null."""
        scanned_df = self._with_secrets(docs, struct("*"))
        text = _redact(
            col("row.text"),
            F.filter("secrets", lambda secret: is_credential(secret["verdict"])),
        )
        return scanned_df.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _with_secrets(self, docs: DataFrame, row: Column) -> DataFrame:
        """Return each document's ``row`` and ``secrets``. Scans texts once and joins only those with a match."""
        input_df = docs.select(
            row.alias("row"), docs[self.repository], docs[self.owner], "text"
        )
        scanned_df = materialize(
            _find_matches(input_df.toDF("row", "repository", "owner", "text"))
        )
        matched_df = scanned_df.filter("size(matches) > 0")
        candidates_df = materialize(_locate_matches(matched_df))
        ownership_df = materialize(
            candidates_df.groupBy("value_sha256").agg(
                count_distinct(struct("owner", "repository")).alias("n_repositories"),
                count_distinct("owner").alias("n_owners"),
            )
        )
        secrets_df = materialize(
            self._assess(join_dimension(candidates_df, ownership_df, "value_sha256"))
        )
        release(candidates_df, ownership_df)
        unmatched_df = scanned_df.filter("size(matches) = 0").select("row")
        df = (
            matched_df.join(secrets_df, "document", "left")
            .select("row", "secrets")
            .unionByName(unmatched_df, True)
        )
        return df.withColumn("secrets", coalesce("secrets", array()))

    def _assess(self, df: DataFrame) -> DataFrame:
        n_owners = col("n_owners")
        n_repositories = col("n_repositories")
        verdict = (
            when(
                (n_owners >= self.example_owners)
                & (n_repositories >= self.example_repositories),
                "example",
            )
            .when(col("placeholder"), "placeholder")
            .when(n_owners > 1, "shared")
            .otherwise("live")
        )
        secret = struct(
            *[
                "start",
                "end",
                "value_start",
                get(lit([rule.name for rule in SECRET_RULES]), "kind").alias("kind"),
            ],
            *["value_sha256", "n_repositories", "n_owners", verdict.alias("verdict")],
        )
        findings_df = df.filter(
            ~get(lit([rule.weak for rule in SECRET_RULES]), "kind")
            | is_credential(verdict)
        )
        sorted_findings = sort_array(
            collect_list(struct("start", "kind", secret.alias("secret")))
        )
        return findings_df.groupBy("document").agg(
            sorted_findings["secret"].alias("secrets")
        )


def is_credential(verdict: Column) -> Column:
    """Check whether a verdict indicates a potentially real credential."""
    return verdict.isin("live", "shared")


def _find_matches(df: DataFrame) -> DataFrame:
    """Replace ``text`` with all rules' ``matches``. ``stride`` is the distance between a rule's successive match ends."""
    cols = {
        rule.name: regexp_extract_all(coalesce("text", lit("")), lit(rule.pattern), 0)
        for rule in SECRET_RULES
    }

    def build_match_structs(rule_index: int, rule: SecretRule) -> Column:
        values = (
            regexp_extract_all("text", lit(rule.pattern), rule.group)
            if rule.group
            else col(rule.name)
        )
        gaps = F.slice(split("text", rule.pattern), 1, size(rule.name))
        parts = arrays_zip(
            col(rule.name).alias("match"), values.alias("value"), gaps.alias("gap")
        )
        matches = transform(
            parts,
            lambda part, match_index: struct(
                lit(rule_index).alias("kind"),
                match_index.alias("place"),
                (length(part["gap"]) + length(part["match"])).alias("stride"),
                length(part["match"]).alias("length"),
                length(part["value"]).alias("value_length"),
                sha2(part["value"], 256).alias("value_sha256"),
                rule.plausible(part["value"]).alias("plausible"),
                part["value"].rlike(_PLACEHOLDER).alias("placeholder"),
            ),
        )
        return when(size(rule.name) > 0, matches).otherwise(array())

    matches = concat(
        *[
            build_match_structs(rule_index, rule)
            for rule_index, rule in enumerate(SECRET_RULES)
        ]
    )
    indexed_df = df.withColumns({**cols, "document": monotonically_increasing_id()})
    return indexed_df.select(
        "document", "row", "repository", "owner", matches.alias("matches")
    )


def _locate_matches(matched_df: DataFrame) -> DataFrame:
    """Return one row per plausible match. ``end`` is the running sum of strides, including implausible matches."""
    exploded_df = matched_df.select(
        "document", "repository", "owner", inline("matches")
    )
    df = exploded_df.withColumn(
        "end",
        F.sum("stride").over(Window.partitionBy("document", "kind").orderBy("place")),
    )
    return df.filter("plausible").select(
        *[
            "document",
            "repository",
            "owner",
            "kind",
            "value_sha256",
            "placeholder",
            "end",
        ],
        (col("end") - col("length")).alias("start"),
        (col("end") - col("value_length")).alias("value_start"),
    )


def _redact(text: Column, secrets: Column) -> Column:
    """Replace each span of ``text`` covered by secret values with a single marker, merging overlaps.

    With starts and ends sorted independently, the uncovered text lies between each end and the next start.
    """
    ends = sort_array(secrets["end"])
    starts = sort_array(secrets["value_start"])
    unredacted_parts = substrings(
        text, concat(array(lit(0)), ends), concat(starts, array(length(text)))
    )
    return when(size(secrets) > 0, array_join(unredacted_parts, REDACTED)).otherwise(
        text
    )
