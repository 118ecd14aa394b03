"""Redact PII and the terms that could re-identify it, using built-in Spark functions.

Masking an address is not enough if the surrounding words occur only with that address. Following
Sánchez and Batet (2016), an entity *e* has information content ``-log p(e)``, of which a
term *t* discloses ``log p(e | t) - log p(e)``. Probabilities are relative document frequencies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.documents import to_keyed_rows
from lectern.llm.patterns import (
    PII_KINDS,
    bind_once,
    extract_substrings,
    find_matches,
    find_pii_mentions,
    accumulate_array,
)
from lectern.operators.joins import lookup_join, prefilter_by_keys
from lectern.plans.lineage import checkpoint, prevent_pushdown, settle
from lectern.plans.sizes import materialize_with_stats

TERM_KIND = "term"
SPAN_KINDS = [*PII_KINDS, TERM_KIND]

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3
_MAX_COMMON_TERMS = 5000


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, *, smoothing: float = 0
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and redacted ``spans``.

    Every email address, IP address, card number and phone number is a protected entity and is
    replaced with a placeholder such as ``[EMAIL]``. In a text that mentions an entity, any word
    whose disclosure of it exceeds ``max_disclosure`` (see :func:`find_disclosures`) is generalised
    to its first three letters plus ``*``. If that stem also exceeds the threshold, or the word
    has at most three letters, it becomes ``[TERM]``. Texts without entities are unchanged.

    Each span has a ``start`` and exclusive ``end`` in code points, a ``kind`` and a
    ``replacement``. Spans are sorted by start, then by ``SPAN_KINDS`` order. Entity spans may
    overlap each other; term spans never overlap another span.

    Null text stays null and has no spans. Identical texts get identical results regardless of
    id, including null ids. Other columns are dropped.
    """
    rows = to_keyed_rows(docs).select("variant", "doc_id", "text")
    pii_texts, _ = _with_entity_groups(_find_texts_with_pii(rows))
    revealing_terms = _find_revealing_terms(
        pii_texts, _compute_disclosure_risks(rows, pii_texts, max_disclosure, smoothing)
    )
    spans = lookup_join(pii_texts, revealing_terms, ["variant"], "left").select(
        "variant",
        _build_redaction_spans(
            F.col("text"), F.col("mentions"), F.col("revealing")
        ).alias("spans"),
    )
    rows_with_spans = lookup_join(
        rows, materialize_with_stats(spans, settle), ["variant"], "left"
    )
    redacted_text = F.when(
        F.col("spans").isNotNull(), _replace_spans(F.col("text"), F.col("spans"))
    )
    return rows_with_spans.select(
        "doc_id",
        redacted_text.otherwise(F.col("text")).alias("text"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def find_disclosures(
    docs: DataFrame, max_disclosure: float = 0.9, *, smoothing: float = 0
) -> DataFrame:
    """Return each ``entity`` and ``term`` pair whose ``disclosure`` exceeds ``max_disclosure``.

    Disclosure is the pair's pointwise mutual information divided by the entity's information
    content: 1 if the term occurs only with the entity. Terms are lowercase words and their stems.
    Every pair that co-occurs at least once is scored. All rows are counted, including duplicates.
    An entity that appears in every row has no information to disclose.

    Counts cannot distinguish a name from any other rare word that co-occurs with an address, so
    both are flagged. To discount such co-occurrences, ``smoothing`` adds that many pseudo-rows
    per term, in which the entity occurs at its corpus-wide rate. This lowers the scores of the
    rarest terms most, including rare names.
    """
    rows = to_keyed_rows(docs).select("variant", "text")
    pii_texts, entity_groups = _with_entity_groups(_find_texts_with_pii(rows))
    risks = _compute_disclosure_risks(rows, pii_texts, max_disclosure, smoothing).drop(
        "shared"
    )
    return lookup_join(risks, entity_groups, ["group"]).select(
        "entity", "term", "disclosure"
    )


def _stem(word: Column) -> Column:
    return F.when(
        F.length(word) > _STEM_LENGTH,
        F.concat(word.substr(1, _STEM_LENGTH), F.lit("*")),
    )


def _extract_terms(text: Column) -> Column:
    def append_stems(words: Column) -> Column:
        return F.concat(
            words, F.array_compact(F.array_distinct(F.transform(words, _stem)))
        )

    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    return bind_once(
        F.array_distinct(F.transform(words, lambda word: F.lower(word))), append_stems
    )


def _find_texts_with_pii(rows: DataFrame) -> DataFrame:
    """Return each distinct ``text`` that has PII ``mentions``, with its row count as ``copies``."""
    annotated_rows = rows.select(
        "variant",
        "text",
        prevent_pushdown(find_pii_mentions(F.col("text"))).alias("mentions"),
    )
    grouped_texts = annotated_rows.filter(F.size("mentions") > 0).groupBy(
        "variant", "text", "mentions"
    )
    return settle(grouped_texts.agg(F.count("*").alias("copies")))


def _explode_entities(pii_texts: DataFrame) -> DataFrame:
    entity = F.explode(F.array_distinct("mentions.entity")).alias("entity")
    return pii_texts.select("variant", "copies", entity)


def _with_entity_groups(pii_texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the texts with the ``groups`` they mention, and an ``entity`` to ``group`` mapping.

    Entities that occur in exactly the same texts have identical statistics and form one group.
    A list of a thousand addresses is therefore paired with each word once, not a thousand times.
    A group is either ``shared`` by several texts or keyed by the ``variant`` of its only text.
    """
    entity_groups = checkpoint(
        _explode_entities(pii_texts)
        .groupBy("entity")
        .agg(
            F.bit_xor("variant").alias("group"),
            F.sum("copies").alias("with_entity"),
            (F.count("*") > 1).alias("shared"),
        )
    )
    groups_by_variant = (
        lookup_join(_explode_entities(pii_texts), entity_groups, ["entity"])
        .groupBy("variant")
        .agg(F.collect_set(F.struct("group", "with_entity", "shared")).alias("groups"))
    )
    return settle(lookup_join(pii_texts, groups_by_variant, ["variant"])), entity_groups


def _build_group_term_pairs(pii_texts: DataFrame, shared: bool) -> DataFrame:
    """Pair each ``term`` in a text with each ``group`` in it that matches the ``shared`` flag."""
    return (
        pii_texts.withColumn(
            "groups", F.filter("groups", lambda group: group["shared"] == shared)
        )
        .filter(F.size("groups") > 0)
        .select(
            "variant",
            "copies",
            "groups",
            F.explode(_extract_terms(F.col("text"))).alias("term"),
        )
        .select("variant", "copies", "term", F.inline("groups"))
    )


def _compute_disclosure_risks(
    rows: DataFrame, pii_texts: DataFrame, max_disclosure: float, smoothing: float
) -> DataFrame:
    """Return ``group``, ``shared``, ``term`` and ``disclosure`` for pairs above the threshold.

    A single-text group co-occurs with each term once per copy, so its pairs need no aggregation.
    """
    if smoothing < 0:
        raise ValueError(f"smoothing must not be negative, but is {smoothing}.")
    pair_columns = ["group", "with_entity", "shared", "term"]
    pairs = settle(
        _build_group_term_pairs(pii_texts, shared=True)
        .groupBy(*pair_columns)
        .agg(F.sum("copies").alias("with_both"))
        .union(
            _build_group_term_pairs(pii_texts, shared=False).select(
                *pair_columns, "copies"
            )
        )
    )
    doc_terms = rows.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    doc_terms = prefilter_by_keys(
        doc_terms, materialize_with_stats(pairs.select("term").distinct()), ["term"]
    )
    num_rows = rows.count()
    p_entity = F.col("with_entity") / F.lit(num_rows)
    p_entity_given_term = (F.col("with_both") + smoothing * p_entity) / (
        F.col("with_term") + smoothing
    )
    disclosure = 1 - F.try_divide(F.log(p_entity_given_term), F.log(p_entity))
    risks = (
        _with_frequencies(pairs, doc_terms, num_rows)
        .select("group", "shared", "term", disclosure.alias("disclosure"))
        .filter(F.col("disclosure") > max_disclosure)
    )
    return settle(risks)


def _find_revealing_terms(pii_texts: DataFrame, risks: DataFrame) -> DataFrame:
    """Collect the ``revealing`` terms per ``variant``. Only shared groups require a join."""
    unshared_risks = risks.filter(~F.col("shared")).select(
        F.col("group").alias("variant"), "term"
    )
    shared_pairs = _build_group_term_pairs(pii_texts, shared=True).select(
        "variant", "group", "term"
    )
    shared_risks = lookup_join(
        shared_pairs, risks.filter("shared").select("group", "term"), ["group", "term"]
    )
    return (
        unshared_risks.union(shared_risks.select("variant", "term"))
        .groupBy("variant")
        .agg(F.collect_set("term").alias("revealing"))
    )


def _with_frequencies(
    pairs: DataFrame, doc_terms: DataFrame, num_rows: int
) -> DataFrame:
    """Add each term's document frequency from ``doc_terms`` to the pairs as ``with_term``.

    The join avoids shuffling the rarest and most frequent terms. Terms that occur once need no
    lookup entry, and a fixed number of top terms, which cover most pairs, are broadcast.
    """
    term_counts = doc_terms.groupBy("term").agg(F.count("*").alias("with_term"))
    repeated_terms = materialize_with_stats(
        term_counts.filter(F.col("with_term") > 1), settle
    )

    def join_frequencies(df: DataFrame) -> DataFrame:
        return lookup_join(df, repeated_terms, ["term"], "left", probe=pairs).fillna(
            1, "with_term"
        )

    if repeated_terms.is_small:
        return join_frequencies(pairs)
    # The number of terms above a fixed relative frequency does not grow with corpus size.
    frequent_terms = repeated_terms.rows.filter(
        F.col("with_term") > num_rows / _MAX_COMMON_TERMS
    )
    top_terms = materialize_with_stats(
        frequent_terms.sort(F.desc("with_term"), "term").limit(_MAX_COMMON_TERMS)
    )
    if not top_terms.is_small:
        return join_frequencies(pairs)
    remaining_pairs = pairs.join(top_terms.hinted(), "term", "left_anti")
    return lookup_join(pairs, top_terms, ["term"]).unionByName(
        join_frequencies(remaining_pairs)
    )


def _build_span(
    start: Column, end: Column, kind: Column, replacement: Column
) -> Column:
    order = F.array_position(F.lit(SPAN_KINDS), kind)
    fields = {
        "start": start,
        "order": order,
        "end": end,
        "kind": kind,
        "replacement": replacement,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _redaction_placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _build_redaction_spans(
    text: Column, mentions: Column, revealing_terms: Column
) -> Column:
    def build_entity_span(mention: Column) -> Column:
        return _build_span(
            mention["start"],
            mention["end"],
            mention["kind"],
            _redaction_placeholder(mention["kind"]),
        )

    def is_revealing(word: Column) -> Column:
        return F.array_contains(revealing_terms, F.lower(word["value"]))

    def build_term_span(word: Column) -> Column:
        stem = _stem(F.lower(word["value"]))
        replacement = F.when(~F.array_contains(revealing_terms, stem), stem).otherwise(
            _redaction_placeholder(F.lit(TERM_KIND))
        )
        return _build_span(word["start"], word["end"], F.lit(TERM_KIND), replacement)

    term_spans = F.transform(
        F.filter(
            _exclude_overlapping_words(find_matches(text, _WORD_PATTERN), mentions),
            is_revealing,
        ),
        build_term_span,
    )
    term_spans = F.when(revealing_terms.isNotNull(), term_spans).otherwise(F.array())
    sorted_spans = F.sort_array(
        F.concat(F.transform(mentions, build_entity_span), term_spans)
    )
    return F.transform(sorted_spans, lambda span: span.dropFields("order"))


def _exclude_overlapping_words(words: Column, mentions: Column) -> Column:
    """Drop words that overlap a mention, using a sweep line to avoid pairwise comparisons."""

    def build_event(position: Column, mention_end: Column, word: Column) -> Column:
        return F.struct(
            position.alias("at"), mention_end.alias("reach"), word.alias("word")
        )

    def keep_if_disjoint(event: Column, max_mention_end: Column) -> Column:
        return F.when(max_mention_end <= event["word"]["start"], event["word"])

    def sweep_events(events: Column) -> Column:
        return F.array_compact(
            F.zip_with(
                events, accumulate_array(events["reach"], F.greatest), keep_if_disjoint
            )
        )

    word_events = F.transform(
        words, lambda word: build_event(word["end"], F.lit(0), word)
    )
    mention_events = F.transform(
        mentions,
        lambda mention: build_event(mention["start"], mention["end"], F.lit(None)),
    )
    return bind_once(F.sort_array(F.concat(word_events, mention_events)), sweep_events)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply each span's replacement to the text, skipping spans fully covered by earlier ones."""

    def rebuild_text(gap_starts: Column) -> Column:
        def get_replacement(span: Column, index: Column) -> Column:
            return F.when(span["end"] > gap_starts[index], span["replacement"])

        gaps = extract_substrings(
            text, gap_starts, F.array_append(spans["start"], F.octet_length(text))
        )
        parts = F.zip_with(
            gaps,
            F.transform(spans, get_replacement),
            lambda gap, replacement: F.array(gap, replacement),
        )
        return F.array_join(F.flatten(parts), "")

    return bind_once(
        F.array_prepend(accumulate_array(spans["end"], F.greatest), 0), rebuild_text
    )
