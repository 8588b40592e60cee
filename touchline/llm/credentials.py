"""Find secrets in texts and judge them by who holds them, with built-in functions only.

A value that many unrelated owners publish is an example copied from documentation. A random-looking
value that one owner holds, in however many repositories, is probably that owner's live credential.
Values are only ever shuffled or stored as SHA-256 fingerprints.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import array_sum, alias_columns
from touchline.llm.corpus import prepare_documents
from touchline.llm.expressions import replace_spans
from touchline.llm.spans import merged_spans
from touchline.storage import saved, scratch_tables


class Detector(NamedTuple):
    """A pattern whose group ``value`` is a candidate if it has ``least`` characters.

    Candidates of a ``base`` detector are always reported, the others only when they look live.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    base: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]*PRIVATE KEY-----"

DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, value=2, least=6, base=True),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    # The published token prefixes of GitHub, GitLab, Slack, Stripe and Google.
    Detector(
        "provider",
        r"(?=[gxsA])(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    # A header without claims and a signature is matched too, and then dropped, so that none is read twice.
    Detector(
        "jwt",
        r"eyJhb[A-Za-z0-9_-]{5,}+(\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,})?",
        value=1,
    ),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]++)@", value=1, least=6),
    Detector("private_key", _PRIVATE_KEY_PATTERN, value=1),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|password|redacted|xxxx"
)


def scan_secrets(
    documents: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = 3,
    least_entropy: float = 2.5,
) -> DataFrame:
    """One row per secret found. ``repository`` and ``owner`` name the columns that say where a document is from.

    Returns ``doc_id``, ``kind``, the match's ``start`` and exclusive ``end`` in code points and its
    ``byte_start`` and ``byte_end``, the value's ``fingerprint``, in how many ``repositories`` and with how
    many ``owners`` the whole corpus holds it, and a ``verdict``:

    - ``example``: at least ``example_owners`` owners hold it, or it spells a placeholder.
    - ``live``: fewer do, and it has ``least_entropy`` bits per character or more.
    - ``weak``: fewer do, but it looks too regular to have been generated.

    Matches of one kind are leftmost and never overlap; those of different kinds may. All null owners
    count as one owner, and so do an owner's null repositories.

    A null text is empty and a long one is processed whole. Rows without an id are left out, rows that share
    one count once, other columns are ignored, and an empty table gives no rows (``touchline.llm.corpus``).
    """
    placed = documents.select(
        "doc_id",
        "text",
        *alias_columns(repository=F.col(repository), owner=F.col(owner))
    )
    with scratch_tables(documents.sparkSession) as save:
        candidates = save(
            find_candidates(prepare_documents(placed, "repository", "owner"))
        )
        # Both sides are stored tables, so that adaptive execution can split a fingerprint that is everywhere.
        judged = candidates.join(
            save(count_repositories_and_owners(candidates)), "fingerprint"
        ).withColumn(
            "verdict",
            F.when(
                F.col("placeholder") | (F.col("owners") >= example_owners), "example"
            )
            .when(F.col("entropy") >= least_entropy, "live")
            .otherwise("weak"),
        )
        base = F.col("kind").isin(
            [detector.kind for detector in DETECTORS if detector.base]
        )
        reported = judged.filter(base | (F.col("verdict") == "live"))
        place = ["doc_id", "kind", "start", "end", "byte_start", "byte_end"]
        return saved(
            reported.select(*place, "fingerprint", "repositories", "owners", "verdict")
        )


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every detector's matches with their offsets, and the fingerprint and looks of their values."""
    # An inner explode would add a filter that runs every pattern a second time.
    found = F.inline_outer(F.concat(*map(_find_matches, DETECTORS)))
    matches = documents.select("doc_id", "repository", "owner", found).filter(
        "kind IS NOT NULL"
    )
    value = F.col("value")
    described = matches.withColumns(
        {
            "long_enough": F.length(value) >= F.col("least"),
            "fingerprint": F.sha2(value, 256),
            "placeholder": value.rlike(_PLACEHOLDER_PATTERN),
            "entropy": F.when(value != "", _shannon_entropy(value)),
        }
    ).drop("value")
    # A match ends where all matches of its kind so far, and the gaps before them, add up to.
    so_far = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum("advance").over(so_far)
    byte_end = F.sum("byte_advance").over(so_far)
    offsets = {
        "start": end - F.col("chars"),
        "end": end,
        "byte_start": byte_end - F.col("bytes"),
        "byte_end": byte_end,
    }
    placed = described.withColumns(offsets).filter("long_enough")
    return placed.select(
        "doc_id",
        "repository",
        "owner",
        "kind",
        *offsets,
        "fingerprint",
        "placeholder",
        "entropy"
    )


def _find_matches(detector: Detector) -> Column:
    def described(pair: Column, number: Column) -> Column:
        match, gap = pair["match"], pair["gap"]
        fields = alias_columns(
            kind=F.lit(detector.kind),
            number=number,
            value=F.regexp_extract(match, detector.pattern, detector.value),
            least=F.lit(detector.least),
            chars=F.length(match),
            bytes=F.octet_length(match),
            advance=F.length(gap) + F.length(match),
            byte_advance=F.octet_length(gap) + F.octet_length(match),
        )
        return F.struct(*fields)

    text, pattern = F.col("text"), detector.pattern
    pairs = F.arrays_zip(
        *alias_columns(
            match=F.regexp_extract_all(text, F.lit(pattern), 0),
            gap=F.split(text, pattern),
        )
    )
    found = F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), described
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array())


def _shannon_entropy(value: Column) -> Column:
    """Bits per character, by the frequencies of the characters in ``value`` itself."""

    def bits(character: Column) -> Column:
        share = 1 - F.length(F.replace(value, character)) / F.length(value)
        return -share * F.log2(share)

    return array_sum(F.array_distinct(F.split(value, "")), bits, "double")


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Per ``fingerprint``, its distinct ``repositories`` and ``owners``. Each level is reduced before its shuffle."""
    holders = candidates.select("fingerprint", "owner", "repository").distinct()
    by_owner = holders.groupBy("fingerprint", "owner").count()
    return by_owner.groupBy("fingerprint").agg(
        *alias_columns(repositories=F.sum("count"), owners=F.count("*"))
    )


def redact(
    documents: DataFrame, secrets: DataFrame, filler: str = "[REDACTED]"
) -> DataFrame:
    """``documents`` with all their columns, and ``filler`` in the text in place of each run of ``secrets``.

    If they have a column ``n_chars``, a changed text gets its new length there. Every row is returned: one
    without an id, a text or a secret as it is. Overlapping and repeated secrets are one run. Ids should be
    unique, since offsets refer to the one text that was scanned.
    """
    found = merged_spans(
        secrets.selectExpr("doc_id", "byte_start AS start", "byte_end AS end")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        found, "doc_id", "left"
    )
    text = replace_spans(F.col("row.text"), F.col("spans"), filler)
    changed = F.col("row").withField("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withField(
            "n_chars", F.length(text).cast(documents.schema["n_chars"].dataType)
        )
    return rows.select(
        F.when(F.isnull("spans"), F.col("row")).otherwise(changed).alias("row")
    ).select("row.*")
