"""Secret scanning based on corpus-wide owner counts, using only DataFrame operations.

Regex rules find candidates, which are then classified by their frequency across the corpus. A value
shared by many owners is treated as a documentation example. A high-entropy value with a single
owner is probably live, however many of that owner's repositories contain it. Values are hashed
during the scan, so plaintext secrets are never stored or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlake.llm.frames import materialize_with_row_ids, sanitize_text
from roomlake.operators.joins import lookup_join


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose match ends with the secret value, captured by group ``group``.

    A match is reported only if its value matches ``required``, but consumes its text either way.
    """

    name: str
    pattern: str
    group: int = 0
    required: str = ""


BASE_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        required=".{6}",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

SECRET_RULES = (
    *BASE_SECRET_RULES,
    # Documented access token prefixes for common providers.
    SecretRule(
        "provider",
        "(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    SecretRule("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, required=".{6}"),
    SecretRule(
        "random",
        "[A-Za-z0-9+_-]{24,}",
        required="^(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]*+[0-9]){3}",
    ),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|change_?me|placeholder|dummy|your[_-]|12345678|(.)\1{5}"
)
_MIN_LIVE_LENGTH = 10
_MIN_LIVE_ENTROPY = 3.0


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and ``findings``, sorted by start offset then rule, for each input row.

    Each finding has its ``kind``; ``start``, ``value_start`` and exclusive ``end`` as zero-based
    code point offsets; the ``value_hash``; the counts of distinct ``owners`` and ``repositories``
    containing the value; and a ``verdict``:

    - 'example': has at least ``min_example_owners`` owners, or multiple owners and at least
      ``min_example_repositories`` repositories,
    - 'weak': is short, predictable or a placeholder,
    - 'live': looks random and has a single owner,
    - 'shared': looks random and has a few owners.

    Null and empty texts have no findings. Null counts as one owner, or as one repository per owner.
    Duplicate rows and rows with null ids are preserved, and duplicates don't inflate the counts.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id",
        owner.alias("owner"),
        repository.alias("repository"),
        sanitize_text().alias("text"),
    )
    matches = F.concat(
        *[_find_matches(rank, rule) for rank, rule in enumerate(SECRET_RULES)]
    )
    scanned = materialize_with_row_ids(
        texts.withColumn("matches", matches).drop("text")
    )
    candidates = scanned.select("row_id", "owner", "repository", F.inline("matches"))

    value_counts = (
        candidates.filter("counts")
        .groupBy("value_hash", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    owner_count = F.col("owners")
    is_example = (owner_count >= min_example_owners) | (
        (owner_count > 1) & (F.col("repositories") >= min_example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "weak")
        .when(owner_count == 1, "live")
        .otherwise("shared")
    )
    end = F.sum("advance").over(Window.partitionBy("row_id", "rank").orderBy("number"))
    finding = F.struct(
        (F.col("end") - F.col("length")).alias("start"),
        "rank",
        "kind",
        (F.col("end") - F.col("value_length")).alias("value_start"),
        "end",
        "value_hash",
        "owners",
        "repositories",
        verdict.alias("verdict"),
    )
    findings = (
        lookup_join(
            candidates.withColumn("end", end).filter("counts"),
            value_counts,
            ["value_hash"],
            "inner",
        )
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    return scanned.join(findings, "row_id", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _find_matches(rank: int, rule: SecretRule) -> Column:
    """Return the leftmost non-overlapping matches of ``rule``.

    ``advance`` is the distance from the end of the previous match to the end of the current one.
    """

    def build_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.name).alias("kind"),
            index.alias("number"),
            (F.length(part.gap) + F.length(part.match)).alias("advance"),
            F.length(part.match).alias("length"),
            F.length(part.value).alias("value_length"),
            F.sha2(part.value, 256).alias("value_hash"),
            part.value.rlike(rule.required).alias("counts"),
            _looks_live(part.value).alias("looks_live"),
        )

    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match"),
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part.match.isNotNull()), build_match_struct
    )
    return F.when(F.col("text").rlike(rule.pattern), matches).otherwise(F.array())


def _looks_live(value: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    return (
        (F.length(value) >= _MIN_LIVE_LENGTH)
        & value.rlike("[0-9]|^AKIA")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= _MIN_LIVE_ENTROPY)
    )
