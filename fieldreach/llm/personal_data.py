"""Personal data by bootstrapped contextual extraction, in built-in functions only.

Email and IP addresses and card and phone numbers are recognised by their form. They are the seeds. The words around
any identifier make lexical patterns such as ``write to _``, and patterns and values form a graph. A pattern is as
reliable as the different values that it stands around; a value is as trusted as its most reliable pattern. Scoring
both in turn (Agichtein and Gravano, "Snowball", 2000) finds identifiers that have no known form.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreach.llm.corpus import join_on_document, unique_column_name, sanitize_text
from fieldreach.llm.mentions import IDENTIFIER, KNOWN_KINDS, find_mentions
from fieldreach.llm.workspace import Workspace, broadcast_if_small, checkpoint_result

KINDS = (*KNOWN_KINDS, IDENTIFIER)


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily patterns are believed.

    A pattern's confidence is the mean trust of its different values, less ``caution`` standard errors (the lower end
    of Wilson's interval), so that a few lucky values or one much copied text prove nothing. From ``min_confidence`` on,
    it passes that confidence to its other values. ``seeds`` names further values that are known to be identifiers.
    """

    min_confidence: float = 0.8
    caution: float = 1.96
    max_passes: int = 5
    seeds: tuple[str, ...] = ()


def find_personal_data(
    documents: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    name: str = "spans",
) -> DataFrame:
    """Add the column ``name``: the personal data in the whole ``text``, ordered by kind as in ``KINDS``, then by start.

    A span has ``kind``, ``start`` and ``end`` in code points, and ``byte_start`` and ``byte_end``. Every mention of a
    discovered value is an ``identifier``, in whatever context. A null or empty text has no spans. Every row stays,
    repeated or not, with all its columns; an earlier column ``name`` is replaced.
    """
    with Workspace(documents.sparkSession) as workspace:
        mentions = workspace.table(find_mentions(documents))
        trusted = bootstrap_trusted_values(mentions, bootstrap, workspace)
        is_known = F.col("kind") != IDENTIFIER
        found = mentions.filter(is_known).unionByName(
            mentions.filter(~is_known).join(trusted, "value", "left_semi")
        )

        span = F.struct("kind", "start", "end", "byte_start", "byte_end").alias("span")
        ranked = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
        spans = checkpoint_result(
            found.groupBy("document").agg(
                F.sort_array(F.collect_list(ranked))["span"].alias(name)
            )
        )

    n_spans = spans.agg(F.sum(F.size(name))).first()[0] or 0
    joined = join_on_document(documents, broadcast_if_small(spans, n_spans), "left")
    return joined.withColumn(name, F.coalesce(name, F.array()))


def redact(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """The same rows and columns, with each span in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first. Where there is a column ``n_chars``, it gets
    the new length. A row without spans stays as it is, also if its text is null.
    """
    spans = unique_column_name(documents, "spans")
    rows = find_personal_data(documents, bootstrap, spans)
    for name, value in {
        "text": _redact_spans(F.col(spans)),
        "n_chars": F.length("text"),
    }.items():
        if name in documents.columns:
            rows = rows.withColumn(
                name, F.when(F.size(spans) > 0, value).otherwise(F.col(name))
            )
    return rows.drop(spans)


def bootstrap_trusted_values(
    mentions: DataFrame, bootstrap: BootstrapConfig, workspace: Workspace
) -> DataFrame:
    """The seeds and every discovered ``value``, each with its ``trust``. Ends early once a pass finds no new value.

    The graph has one edge per different pattern and value. Both steps aggregate before they shuffle and join stored
    tables, so adaptive execution can split a pattern or value that has a large share of the edges.
    """
    edges = workspace.table(
        mentions.select(
            "value", F.explode(_extract_context_patterns()).alias("pattern")
        ).distinct()
    )
    is_seed = (F.col("kind") != IDENTIFIER) | F.col("value").isin(*bootstrap.seeds)
    trusted = workspace.table(
        mentions.filter(is_seed).select("value", F.lit(1.0).alias("trust")).distinct()
    )
    n_trusted = trusted.count()
    for _ in range(bootstrap.max_passes):
        confidence = _wilson_lower_bound(
            F.coalesce(F.sum("trust"), F.lit(0.0)), F.count("*"), bootstrap.caution
        )
        patterns = (
            edges.join(trusted, "value", "left")
            .groupBy("pattern")
            .agg(confidence.alias("trust"))
        )
        reliable = workspace.table(
            patterns.filter(F.col("trust") >= bootstrap.min_confidence)
        )
        vouched = (
            edges.join(reliable, "pattern")
            .select("value", "trust")
            .unionByName(trusted)
        )
        trusted = workspace.table(
            vouched.groupBy("value").agg(F.max("trust").alias("trust"))
        )
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_before:
            break
    return trusted


def _extract_context_patterns() -> Column:
    """A mention's contexts: the word before it, the two words before it, and the words on both sides."""

    def words(side: str, pattern: str) -> Column:
        plain = F.regexp_replace(F.lower(side), r"\s+", " ")
        return F.nullif(F.regexp_extract(plain, pattern, 0), F.lit(""))

    one_before = words("before", r"(?<!\p{L})\p{L}++\P{L}{0,4}$")
    two_before = words("before", r"(?<!\p{L})\p{L}++\P{L}{1,4}\p{L}++\P{L}{0,4}$")
    one_after = words("after", r"^\P{L}{0,4}\p{L}+")
    slot = F.lit("_")
    contexts = (
        F.concat(one_before, slot),
        F.concat(two_before, slot),
        F.concat(one_before, slot, one_after),
    )
    return F.array_compact(F.array(*contexts))


def _wilson_lower_bound(successes: Column, n: Column, z: float) -> Column:
    """The lower end of Wilson's interval, rounded so that the order of a sum cannot tip it over a threshold."""
    spread = z * F.sqrt(
        F.greatest(successes * (n - successes) / n, F.lit(0.0)) + z**2 / 4
    )
    return F.round((successes + z**2 / 2 - spread) / (n + z**2), 6)


def _redact_spans(spans: Column) -> Column:
    """The text with its spans replaced. Cutting bytes rather than characters keeps each cut from rereading the text."""

    def start_of(span: Column) -> Column:
        return F.struct(
            span["byte_start"].alias("at"),
            -span["byte_end"],
            span["kind"].alias("kind"),
        )

    def rebuilt(cut: Column) -> Column:
        # With starts and ends sorted apart, text is uncovered just from the i-th end to the next start.
        def piece(start: Column, index: Column) -> Column:
            since = F.coalesce(F.get(cut["ends"], index - 1), F.lit(0))
            kept = F.substring(cut["bytes"], since + 1, start["at"] - since).cast(
                "string"
            )
            return F.when(
                start["at"] >= since,
                F.concat(kept, F.lit("["), F.upper(start["kind"]), F.lit("]")),
            )

        rest = F.substr(cut["bytes"], F.element_at(cut["ends"], -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(cut["starts"], piece), ""), rest)

    cut = F.struct(
        sanitize_text().cast("binary").alias("bytes"),
        F.sort_array(F.transform(spans, start_of)).alias("starts"),
        F.sort_array(spans["byte_end"]).alias("ends"),
    )
    # As the one element of an array, the parts are computed once rather than for every span.
    return F.transform(F.array(cut), rebuilt)[0]
