"""Detect credentials and use ownership to distinguish live secrets from copied examples.

A key published in a tutorial appears under many owners, while a leaked key has a single owner, however
many repositories contain it. Every candidate is therefore hashed and counted across the whole corpus. Only
the hashes are shuffled or stored, never the values. The scan uses only built-in Spark functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.llm.common.corpus import deduplicate_by_id
from fleetvitals.llm.common.tasks import workspace
from fleetvitals.scratch import spilled


class SecretRule(NamedTuple):
    """A match of `pattern` is a candidate if capture group `value` has at least `min_length` characters and matches `needs`."""

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 0
    needs: str = ""


# Patterns that are always reported, regardless of verdict.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Any long mix of digits, lowercase and uppercase letters. Too broad to report unless ownership suggests it is live.
OPAQUE_TOKEN_RULE = SecretRule(
    "opaque", r"(?<![\w+/-])[\w+/-]{20,}", needs=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
)
RULES = (*BASE_RULES, OPAQUE_TOKEN_RULE)
LIVE = "live"

# Common placeholders used instead of a real secret.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx|123456"
)
MIN_DISTINCT_CHARACTERS = 8


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    char_class_count = sum(
        value.rlike(char_class).cast("int")
        for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return (
        (char_class_count >= 2)
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return an array of the rule's matches, each with the length of the gap since the previous match."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.value) if rule.value else match
        )
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.when(
                (F.length(value) >= rule.min_length) & value.rlike(rule.needs), value
            ).alias("value"),
        )

    match_structs = F.zip_with(
        rule.kind, F.split("text", rule.pattern), build_match_struct
    )
    return F.when(F.size(rule.kind) > 0, match_structs).otherwise(F.array())


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per candidate, with offsets computed from the running sum of gap and match lengths."""
    matches = documents.withColumns(
        {
            rule.kind: F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            for rule in RULES
        }
    )
    exploded = F.posexplode(F.concat(*map(_extract_matches, RULES))).alias(
        "number", "match"
    )
    hashed = matches.select("doc_id", "owner", "repository", exploded).select(
        *(
            "doc_id",
            "owner",
            "repository",
            "number",
            "match.kind",
            "match.gap",
            "match.length",
        ),
        F.length("match.value").alias("value_length"),
        F.sha2("match.value", 256).alias("secret_hash"),
        _looks_random(F.col("match.value")).alias("looks_random"),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    return (
        hashed.withColumn("end", end)
        .filter(F.col("secret_hash").isNotNull())
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "value_start": F.col("end") - F.col("value_length"),
            }
        )
        .drop("number", "gap", "length", "value_length")
    )


def find_secrets(
    documents: DataFrame,
    owner: Column | str,
    repository: Column | str,
    max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """Return one row per candidate secret in `text`, with its offsets, owner and repository counts, and a `verdict`.

    `start`, `value_start` and the exclusive `end` are code point offsets. Matches of the same kind are
    leftmost and non-overlapping; matches of different kinds may overlap. The verdict is

    - `example` if the value has more than `max_owners` owners, or multiple owners and more than
      `max_repositories` repositories;
    - otherwise `live` if it looks random, and `placeholder` if it does not.

    Null and empty texts have no candidates, and long texts are scanned in full. A null owner or repository
    counts as a distinct value. Rows with a null `doc_id` are dropped, and duplicate ids keep the text
    that sorts first. Empty input gives empty output, and other columns are ignored.
    """
    columns = {
        "doc_id": "doc_id",
        "text": "text",
        "owner": owner,
        "repository": repository,
    }
    deduplicated = deduplicate_by_id(
        documents.select(*columns.values()).toDF(*columns),
        order=("text", "owner", "repository"),
    )
    with workspace(documents.sparkSession) as materialize:
        candidates = materialize(_find_candidates(deduplicated))
        # Each step does a map-side partial aggregation, so a very common value does not skew the shuffle.
        secret_repositories = candidates.select(
            "secret_hash", "owner", "repository"
        ).distinct()
        by_owner = secret_repositories.groupBy("secret_hash", "owner").count()
        secret_counts = by_owner.groupBy("secret_hash").agg(
            F.count("*").alias("owners"), F.sum("count").alias("repositories")
        )
        is_example = (F.col("owners") > max_owners) | (
            (F.col("owners") > 1) & (F.col("repositories") > max_repositories)
        )
        verdict = (
            F.when(is_example, "example")
            .when(F.col("looks_random"), LIVE)
            .otherwise("placeholder")
        )
        classified = candidates.join(
            materialize(secret_counts), "secret_hash"
        ).withColumn("verdict", verdict)
        location_columns = ("doc_id", "kind", "start", "value_start", "end")
        return spilled(
            classified.select(
                *location_columns, "secret_hash", "owners", "repositories", "verdict"
            )
        )


def collect_secret_spans(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with its (start, kind, end) `spans` and its count of widely copied `examples`.

    The spans include every `BASE_RULES` finding, plus a span of kind `live` for each value with that
    verdict. They are sorted by start and then by kind, in `BASE_RULES` order with `live` last.
    """
    kinds = [*(rule.kind for rule in BASE_RULES), LIVE]

    def collect_spans(condition: Column, start_column: str, kind: Column) -> Column:
        rank = F.array_position(F.lit(kinds), kind)
        span = F.struct(
            F.col(start_column).alias("start"),
            rank.alias("rank"),
            kind.alias("kind"),
            "end",
        )
        return F.collect_set(F.when(condition, span))

    base_spans = collect_spans(F.col("kind").isin(kinds), "start", F.col("kind"))
    live_spans = collect_spans(F.col("verdict") == LIVE, "value_start", F.lit(LIVE))
    # Union in an empty row per document to keep documents without findings while avoiding a join.
    combined = findings.unionByName(
        documents.select("doc_id").dropna(), allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(
        F.transform(
            F.sort_array(F.concat(base_spans, live_spans)),
            lambda span: span.dropFields("rank"),
        ).alias("spans"),
        F.size(
            F.collect_set(F.when(F.col("verdict") == "example", F.col("secret_hash")))
        ).alias("examples"),
    )
