"""Credential scanning that distinguishes leaks from examples by ownership, using only DataFrame functions.

An example key from a tutorial appears across many repositories and owners, whereas a leaked key belongs to a single
owner however often it is reused. Candidates are therefore hashed and their occurrences aggregated across the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlens.llm.corpus import text_or_empty
from eventlens.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """Secret detector based on the leftmost non-overlapping matches of the Java regex `pattern`.

    Capture group `group` holds the secret, which must have at least `min_length` characters. Matches of a `base`
    detector are always reported. Other matches are reported only if they look like a leaked live credential.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


_KEYWORD = "(?i)(password|passwd|secret|token|api_?key)"
_TOKEN_CHARACTER = "[A-Za-z0-9_-]"

DETECTORS = (
    Detector(
        "assign",
        _KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", base=True),
    Detector("hex", "[0-9a-f]{32,}", base=True),
    Detector(
        "prefixed",
        rf"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza){_TOKEN_CHARACTER}{{16,}}",
    ),
    Detector(
        "jwt",
        rf"eyJ(?<!{_TOKEN_CHARACTER}eyJ){_TOKEN_CHARACTER}{{8,}}+(?:\.{_TOKEN_CHARACTER}{{8,}}+){{2}}",
    ),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{16,})", 1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)@", 1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)-----END [A-Z ]+-----",
        1,
    ),
    Detector(
        "opaque",
        r"\b(?=[A-Za-z0-9]{32})(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])[A-Za-z0-9]++",
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|12345678|[$<{]|(.)\1{7}"


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start offset and then detector order.

    Each span has `kind`, `start` and exclusive `end` (zero-based code point offsets of the match), `base`,
    `secret_sha256`, the secret's corpus-wide `n_repositories` and `n_owners`, and one of these `verdict` values:

    - `example`: appears under at least `min_example_owners` owners and `min_example_repos` repositories;
    - `placeholder`: is not widely copied, but does not look like a live credential;
    - `owner_specific`: looks live and appears under a single owner;
    - `shared`: looks live and appears under a few owners, for example after a fork.

    Secrets leave the scanning task only as hashes. Null and empty texts have no spans. All null owners count as one
    owner, and all null repositories as one repository. There is one output row per input row, including duplicates
    and null ids. Long texts are scanned in full, with no limit on the number of spans.
    """
    matches = concat(
        *(
            _find_matches(text_or_empty(text_col), index, detector)
            for index, detector in enumerate(detectors)
        )
    )
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            col(id_col).alias("doc_id"),
            xxhash64(repository).alias("repository"),
            xxhash64(owner).alias("owner"),
            matches.alias("matches"),
        )
    )
    candidates = scanned.select("row", "repository", "owner", inline("matches"))
    secret_counts = (
        candidates.filter("long_enough")
        .groupBy("secret_sha256")
        .agg(
            count_distinct("repository").alias("n_repositories"),
            count_distinct("owner").alias("n_owners"),
        )
    )
    verdict = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repos),
            "example",
        )
        .when(~col("looks_live"), "placeholder")
        .when(col("n_owners") == 1, "owner_specific")
        .otherwise("shared")
    )
    # Materialising the counts makes them a plain scan, so Spark can split join partitions skewed by a common example.
    classified = (
        _with_match_offsets(candidates)
        .join(materialize(secret_counts), "secret_sha256")
        .withColumn("verdict", verdict)
    )
    span = struct(
        "kind",
        "start",
        "end",
        "base",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    spans = (
        classified.filter("base OR verdict IN ('owner_specific', 'shared')")
        .groupBy("row")
        .agg(
            sort_array(
                collect_list(struct("start", "detector", span.alias("span")))
            ).span.alias("spans")
        )
    )
    return scanned.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _find_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches in order, each with its length and the length of the preceding gap."""
    pattern = lit(detector.pattern)

    def build_match_struct(match: Column, match_index: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.base).alias("base"),
            match_index.alias("number"),
            length(match.gap).alias("gap"),
            length(match.whole).alias("length"),
            (length(match.secret) >= detector.min_length).alias("long_enough"),
            _is_likely_credential(match.secret).alias("looks_live"),
            sha2(match.secret, 256).alias("secret_sha256"),
        )

    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.group).alias("secret"),
    )
    matches = transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), build_match_struct
    )
    return when(regexp_like(text, pattern), matches).otherwise(array())


def _is_likely_credential(secret: Column) -> Column:
    """Check that a secret mixes at least two of digits, lowercase and uppercase letters, and is not a placeholder."""
    n_char_classes = sum(
        secret.rlike(char_class).cast("int")
        for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return (n_char_classes >= 2) & ~secret.rlike(_PLACEHOLDER)


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add `start` and `end` offsets, then drop matches that are too short. These still count towards later offsets."""
    running_window = (
        Window.partitionBy("row", "detector")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    return with_end.withColumn("start", col("end") - col("length")).filter(
        "long_enough"
    )
