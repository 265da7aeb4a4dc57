"""Secret scanning that uses ownership counts to distinguish live credentials from examples.

A key copied from a tutorial appears under many owners. A leaked key has the same format, but is
confined to one owner, even if it appears in many of their repositories.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.operators.tables import get_shared_dir

# Kind -> (regex, secret capture group, minimum secret length). The group must end the match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}",
        0,
        20,
    ),
}
BASE_KINDS = ["assign", "access", "hex"]

# Common placeholders used instead of a real secret.
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|123456"
MIN_DISTINCT_CHARACTERS = 8


def find_candidates(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return the matches of every pattern, with code point offsets and a hash of the secret.

    Offsets are the running sum of match and gap lengths. Only those lengths and the hash are
    shuffled: neither the text nor the secret leaves the task that read it.
    """
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(min_length).alias("least"),
            F.when(
                F.col("text").rlike(pattern),
                F.arrays_zip(
                    F.split("text", pattern).alias("gap"),
                    F.regexp_extract_all("text", F.lit(pattern), 0).alias("match"),
                    F.regexp_extract_all("text", F.lit(pattern), group).alias("secret"),
                ),
            ).alias("matches"),
        )
        for kind, (pattern, group, min_length) in PATTERNS.items()
    ]
    secret = F.col("found.secret")
    looks_random = (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(PLACEHOLDER)
        & (F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARACTERS)
    )
    key_cols = ["doc_id", "text_hash", "repository", "owner"]
    matches = (
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.col(repository).alias("repository"),
            F.col(owner).alias("owner"),
            F.inline(F.array(*matches_by_kind)),
        )
        .select(
            *key_cols, "kind", "least", F.posexplode("matches").alias("number", "found")
        )
        .filter(secret.isNotNull())
        .select(
            *key_cols,
            "kind",
            "least",
            "number",
            (F.length("found.gap") + F.length("found.match")).alias("advance"),
            F.length(secret).alias("length"),
            F.unhex(F.sha2(secret, 256)).alias("secret_hash"),
            looks_random.alias("looks_random"),
        )
        .distinct()
    )

    match_window = Window.partitionBy(*key_cols, "kind").orderBy("number")
    return (
        matches.withColumn("end", F.sum("advance").over(match_window))
        .filter(F.col("length") >= F.col("least"))
        .select(
            *key_cols,
            "kind",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            "secret_hash",
            "looks_random",
        )
    )


def scan_secrets(
    documents: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return one row per candidate secret in a document, with corpus-wide ownership counts.

    The columns are ``doc_id``, ``text_hash``, ``kind``, ``start`` and ``end`` (code point offsets,
    end exclusive), ``secret_hash``, ``n_repositories``, ``n_owners`` and a ``verdict``:

    * ``example`` if it appears under at least ``min_example_owners`` owners and in at least
      ``min_example_repositories`` repositories;
    * otherwise ``live`` if it looks random and is not a placeholder;
    * otherwise ``implausible``.

    Only matches of different kinds can overlap. Null and empty texts produce no rows, and
    duplicate rows count once. Null owners count as a single owner and null repositories as a
    single repository, which biases the verdict towards ``live``.
    """
    get_shared_dir(documents.sparkSession)
    candidates = find_candidates(documents, repository, owner).checkpoint()

    # Each step uses partial aggregation, so an example found in every repository is not a hot key.
    # Checkpoint the result so Spark can split that key's skewed partition in the join below.
    ownership_counts = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .agg(F.count("*").alias("n_repositories"))
        .groupBy("secret_hash")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
        .checkpoint()
    )

    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("implausible")
    )
    return candidates.join(ownership_counts, "secret_hash").select(
        "doc_id",
        "text_hash",
        "kind",
        "start",
        "end",
        "secret_hash",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    )


def secret_report(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Summarise ``scan_secrets`` for each row of ``documents``, including clean and duplicate rows.

    ``spans`` lists ``kind:start:end`` entries sorted by start and kind. It includes every match of
    the base kinds regardless of verdict, plus a ``live`` span for each live credential, even if no
    base pattern matches it. ``base_sha256`` is the digest of the base spans only.
    """
    kinds = F.array(*map(F.lit, [*BASE_KINDS, "live"]))

    def build_span(kind: Column | str) -> Column:
        return F.struct(
            "start", F.array_position(kinds, kind).cast("int").alias("rank"), "end"
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                F.sort_array(spans),
                lambda s: F.concat_ws(
                    ":", F.element_at(kinds, s["rank"]), s["start"], s["end"]
                ),
            ),
        )

    is_base = F.col("kind").isin(BASE_KINDS)
    verdict = F.col("verdict")
    count_conditions = {f"n_{kind}": F.col("kind") == kind for kind in BASE_KINDS}
    count_conditions |= {
        "n_live": verdict == "live",
        "n_examples": verdict == "example",
    }
    per_document = findings.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.collect_set(F.when(is_base, build_span(F.col("kind")))).alias("base"),
        F.collect_set(F.when(verdict == "live", build_span("live"))).alias("live"),
        *[
            F.size(F.collect_set(F.when(condition, F.col("start"))))
            .cast("bigint")
            .alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    return (
        documents.select(
            F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
        )
        .join(per_document, "key", "left")
        .fillna(0, list(count_conditions))
        .select(
            "key.doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
            format_spans(F.concat("base", "live")).alias("spans"),
            "n_live",
            "n_examples",
        )
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document, using ``source`` as owner and ``doc_id`` as repository."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return secret_report(
        documents, scan_secrets(documents, repository="doc_id", owner="source")
    )
