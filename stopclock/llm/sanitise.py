"""Redact personal data, and terms that could re-identify it, using only built-in Spark functions.

Masking an e-mail address is not enough if a rare surname next to it remains. Every identifier is therefore treated as
a *protected entity*, and corpus statistics measure how much each other term discloses about it (following Sanchez and
Batet, "C-sanitized", 2016).

An observation is a distinct (document, term) pair, and it counts towards an entity if the document contains that
entity. The entity's information content is ``-log P(entity)``. Its pointwise mutual information (PMI) with a term is
``log(P(entity | term) / P(entity))``. The term's *disclosure* is the PMI divided by the information content: 1 if the
term never occurs without the entity, 0 if the two are independent. A term that reaches the disclosure threshold is
generalised if its generalisation stays below the threshold, and is redacted otherwise. There is no minimum frequency:
a term that occurs nowhere else has a disclosure of 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from stopclock.frames import join_lookup
from stopclock.llm.columns import sha256_digest, valid_utf8_text
from stopclock.llm.identifiers import IDENTIFIER_KINDS, find_identifiers, has_identifier
from stopclock.llm.scratch import workspace
from stopclock.llm.spans import find_match_spans, replace_spans
from stopclock.storage.tables import materialize

TERM_KIND = "term"
REDACTION_MARKER = "[REDACTED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHARACTERS}]+"
_DELIMITED_TERM_PATTERN = (
    f"[^{_TERM_CHARACTERS}]([{_TERM_CHARACTERS}]++)(?=[^{_TERM_CHARACTERS}])"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def first_letters(term: Column) -> Column:
    """Generalise a term to its 3-character prefix, e.g. ``kow*`` or ``902*``. Null unless the term is longer."""
    return when(F.length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that control which terms are sanitised and how they are generalised.

    Attributes:
        max_disclosure: A term is sanitised if it discloses at least this fraction of an entity's information content.
        generalise: Maps a lower-case term to its generalisation, or to null. It may look the term up in a taxonomy.
    """

    max_disclosure: float = 0.9
    generalise: Callable[[Column], Column] = first_letters


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add a ``spans`` column that locates personal data, and a ``sanitised`` column with those spans replaced.

    A span has a ``start`` and exclusive ``end`` in code points, a ``kind`` and a ``replacement``. The kind is one of
    ``identifiers.IDENTIFIER_KINDS`` or ``term``, and spans are sorted by start and then by kind in that order. A term
    that discloses an entity is sanitised throughout every document that contains both. Documents without an
    identifier are never changed.

    Null and empty texts have no spans and are unchanged. The output has one row per input row, so empty input gives
    empty output. Other columns pass through, but existing ``spans`` and ``sanitised`` columns are overwritten. Only
    documents that contain an identifier are shuffled.
    """
    is_affected = has_identifier(valid_utf8_text())
    with workspace(documents.sparkSession) as materialize_result:
        texts = _find_texts_with_identifiers(documents.filter(is_affected))
        disclosing_terms = _find_disclosing_terms(
            texts, _term_counts(documents), policy
        )
        redactions = materialize_result(
            _build_redactions(texts, disclosing_terms), "personal-data"
        )

    unaffected = documents.filter(~is_affected).withColumns(
        {"spans": array().cast(_SPANS_SCHEMA), "sanitised": col("text")}
    )
    affected = documents.filter(is_affected).drop("spans", "sanitised")
    keyed = affected.select(
        sha256_digest(valid_utf8_text()).alias("text_digest"), struct("*").alias("row")
    )
    return unaffected.unionByName(
        join_lookup(keyed, redactions, ["text_digest"]).select(
            "row.*", "spans", "sanitised"
        )
    )


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Replace personal data in the ``text`` column, leaving all other columns unchanged."""
    annotated = find_personal_data(
        documents.select("text", struct("*").alias("document")), policy
    )
    return annotated.select(
        col("document").withField("text", col("sanitised")).alias("row")
    ).select("row.*")


def _find_texts_with_identifiers(documents: DataFrame) -> DataFrame:
    """Deduplicate texts, adding a row count (``copies``), their ``identifiers`` and a masked text (``blanked``)."""
    texts = documents.select(valid_utf8_text().alias("text")).groupBy(
        sha256_digest(col("text")).alias("text_digest")
    )
    texts = texts.agg(first("text").alias("text"), count("*").alias("copies"))
    masked_text = replace_spans(
        col("text"), col("identifiers"), lambda span, length: repeat(lit(" "), length)
    )
    texts = texts.withColumn("identifiers", find_identifiers(col("text"))).withColumn(
        "blanked", masked_text
    )
    return materialize(texts, "affected-texts")


def _term_counts(documents: DataFrame) -> DataFrame:
    terms = array_distinct(
        regexp_extract_all(lower(valid_utf8_text()), lit(_TERM_PATTERN), 0)
    )
    return materialize(
        documents.select(explode(terms).alias("term")).groupBy("term").count(),
        "term-counts",
    )


def _distinct_terms(text: Column) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(_TERM_PATTERN), 0), lower)
    )


def _find_entity_mentions(texts: DataFrame, n_observations: int) -> DataFrame:
    """Return each text's entities, with their document frequency (``documents``) and ``information`` content.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    This avoids an addresses-by-names cross product for documents such as contact directories.
    """
    n_terms = size(_distinct_terms(col("blanked"))).alias("terms")
    text_stats = materialize(
        texts.select("text_digest", "copies", "identifiers.entity", n_terms), "entities"
    )
    text_entities = text_stats.withColumn("entity", explode(array_distinct("entity")))
    entities = text_entities.groupBy("entity").agg(
        array(
            *(bit_xor(xxhash64(lit(seed), "text_digest")) for seed in range(4))
        ).alias("texts_digest"),
        F.sum("copies").alias("documents"),
        (-log(F.sum(col("copies") * col("terms")) / n_observations)).alias(
            "information"
        ),
    )
    entities = entities.groupBy("texts_digest", "documents", "information").agg(
        F.min("entity").alias("entity")
    )
    mentions = join_lookup(text_entities, entities, ["entity"], "inner")
    return materialize(
        mentions.select("text_digest", "entity", "documents", "information"), "mentions"
    )


def _find_disclosing_terms(
    texts: DataFrame, term_counts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` that discloses an entity in its text, with a ``generalisation`` if safe for that entity."""
    (n_observations,) = term_counts.agg(F.sum("count")).first()
    mentions = _find_entity_mentions(texts, n_observations or 1)
    generalised_term = policy.generalise(col("term")).cast("string").alias("broader")
    terms = texts.select(
        "text_digest", "copies", explode(_distinct_terms(col("blanked"))).alias("term")
    )

    def is_disclosing(cooccurrence_col: str) -> Column:
        mutual_information = log(
            col(cooccurrence_col) / greatest(cooccurrence_col, "count")
        ) + col("information")
        return mutual_information >= policy.max_disclosure * col("information")

    def find_disclosing_pairs(pairs: DataFrame, term_col: str) -> DataFrame:
        cooccurrences = pairs.groupBy("entity", term_col, "count", "information").agg(
            F.sum("copies").alias("together")
        )
        return cooccurrences.filter(is_disclosing("together")).select(
            "entity", term_col
        )

    # Prune pairs that would stay below the threshold even if the term occurred in all of the entity's documents.
    pairs = join_lookup(
        join_lookup(terms, term_counts, ["term"]), mentions, ["text_digest"], "inner"
    )
    pairs = materialize(pairs.filter(is_disclosing("documents")), "candidates")
    disclosing_terms = join_lookup(
        pairs, find_disclosing_pairs(pairs, "term"), ["entity", "term"], "left_semi"
    )
    disclosing_terms = materialize(
        disclosing_terms.select("text_digest", "entity", "term", generalised_term),
        "revealing",
    )

    # Score each generalisation over all the terms that map to it, including those pruned above.
    generalised_counts = term_counts.groupBy(generalised_term).agg(
        F.sum("count").alias("count")
    )
    candidate_counts = materialize(
        join_lookup(
            disclosing_terms.select("broader").distinct(),
            generalised_counts,
            ["broader"],
        ),
        "broader-counts",
    )
    text_generalisations = join_lookup(
        terms.select("text_digest", "copies", generalised_term),
        candidate_counts,
        ["broader"],
        "inner",
    )
    unsafe_pairs = find_disclosing_pairs(
        join_lookup(text_generalisations, mentions, ["text_digest"], "inner"), "broader"
    )
    flagged_terms = join_lookup(
        disclosing_terms,
        unsafe_pairs.withColumn("is_unsafe", lit(True)),
        ["entity", "broader"],
    )
    generalisation = when(col("is_unsafe").isNull(), col("broader"))
    return flagged_terms.select(
        "text_digest", "term", generalisation.alias("generalisation")
    )


def _build_redactions(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Build the ``spans`` and ``sanitised`` columns for each text from its identifiers and disclosing terms."""
    # A generalisation must be safe for every entity that its term discloses.
    is_safe = bool_and(col("generalisation").isNotNull())
    replacement = (
        when(is_safe, F.max("generalisation"))
        .otherwise(REDACTION_MARKER)
        .alias("replacement")
    )
    replacements = materialize(
        disclosing_terms.groupBy("text_digest", "term").agg(replacement), "replacements"
    )
    occurrences = (
        join_lookup(
            texts,
            replacements.select("text_digest").distinct(),
            ["text_digest"],
            "left_semi",
        )
        .select("text_digest", inline(find_match_spans(col("blanked"), _TERM_PATTERN)))
        .withColumn("term", lower("value"))
    )
    term_span = struct(
        "start",
        lit(len(IDENTIFIER_KINDS)).alias("order"),
        "end",
        lit(TERM_KIND).alias("kind"),
        "replacement",
    )
    term_spans = join_lookup(
        occurrences, replacements, ["text_digest", "term"], "inner"
    ).groupBy("text_digest")
    term_spans = term_spans.agg(collect_list(term_span).alias("terms"))

    def add_replacement_label(span: Column) -> Column:
        label = concat(lit("["), upper(span["kind"]), lit("]"))
        return span.dropFields("entity").withField("replacement", label)

    spans = sort_array(
        concat(
            transform("identifiers", add_replacement_label), coalesce("terms", array())
        )
    )
    spans = transform(spans, lambda span: span.dropFields("order"))
    sanitised = replace_spans(
        col("text"), col("spans"), lambda span, length: span["replacement"]
    )
    annotated = texts.join(term_spans, "text_digest", "left").withColumn("spans", spans)
    return annotated.select("text_digest", "spans", sanitised.alias("sanitised"))
