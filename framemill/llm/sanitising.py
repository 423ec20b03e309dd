"""Information-theoretic corpus sanitisation, using only built-in Spark functions.

Masking an address is not enough if a word that nearly always co-occurs with it remains. Following
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a
term's disclosure of an entity is their pointwise mutual information (PMI) divided by the entity's
information content: log(P(entity | term) / P(entity)) / -log P(entity). It is 0 for a term that is
independent of the entity, and 1 for a term that fully identifies it.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.llm.columns import bind, prefix_scan, text_or_empty
from framemill.llm.keys import join_as_struct, document_key, unique_column_name
from framemill.llm.personal_data import find_spans, find_pii_spans
from framemill.operators.skew import join_lookup, prefilter_by_keys
from framemill.storage.scratch import materialize, scratch_scope

REMOVED = "[REMOVED]"

_TERM_CHARS = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_TERM_CHARS}]++"
_TERM_GAP = f"[^{_TERM_CHARS}]++"
_NAME = rf"(?<=[{_TERM_CHARS},;]\h)[\p{{Lu}}\p{{Lt}}][{_TERM_CHARS}]*+"
_POSSIBLE_NAME = rf"(?<![{_TERM_CHARS}])[\p{{Lu}}\p{{Lt}}\p{{Lo}}][{_TERM_CHARS}]*+"

# Spark map lookups are linear scans, so each document's terms are hashed into this many buckets.
_SHELVES = 256

# Floating-point tolerance, so that rounding never excludes a term that lies exactly on a bound.
_ROUNDING_ROOM = 1 + 1e-9


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entities to protect and the disclosure thresholds for masking terms.

    Every PII value is a protected entity, as is each phrase in `protected`. A term is a
    case-insensitive run of letters and digits. It co-occurs with an entity in every document that
    contains both, regardless of distance.

    Any rare word can co-occur with an entity by chance, so a pair found in fewer than `min_texts`
    distinct texts is down-weighted proportionally, unless the term looks like a name in those
    texts. A term capitalised mid-sentence gets full weight. For a capitalised sentence-initial
    term, or one in a caseless script, the weight grows with the number of documents that lack it.

    A term whose disclosure reaches `generalise_at` is replaced with its entry in `broader`, falling
    back to its initial. At `remove_at` or above it is fully redacted.
    """

    generalise_at: float = 0.95
    remove_at: float = 0.99
    min_texts: int = 2
    protected: tuple[str, ...] = ()
    broader: Mapping[str, str] = field(default_factory=dict)


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Mask protected entities and every occurrence of the terms that disclose them.

    Adds `sanitised_text`, and `spans` of `kind`, `start` and `end` in the original text. Spans are
    ordered by kind (email, ip, card, phone, protected, term), then by start offset. Spans of
    different kinds may overlap, but terms inside an entity are omitted.

    Null or empty text yields no spans and an empty string. Duplicate rows get the same result; like
    any duplicate text, they count towards frequencies but not towards `min_texts`. Other columns
    are preserved, and empty input produces empty output.
    """
    join_key = document_key(id_col, text_col)
    text = text_or_empty(text_col)
    with scratch_scope() as materialize_result:
        risky_terms = materialize(
            compute_term_disclosures(docs, policy, text_col), "risky-terms"
        )
        doc_terms = _join_term_facts(
            _explode_terms(docs, text, join_key.alias("key")), risky_terms
        )
        replacements = materialize_result(
            _replacements(doc_terms, policy), "term-replacements"
        )

    lookup_col, entities_col, masks_col = (
        unique_column_name(docs, hint) for hint in ("found", "entities", "masks")
    )
    term_masks = F.filter(masks_col, lambda mask: mask.kind == "term")
    output_cols = {
        "spans": F.concat(
            F.transform(entities_col, _span_location),
            F.transform(term_masks, _span_location),
        ),
        "sanitised_text": _apply_masks(text, F.col(masks_col)),
    }
    return (
        join_as_struct(docs, join_key, replacements, lookup_col)
        .withColumn(entities_col, _find_entity_spans(text, policy))
        .withColumn(
            masks_col, _masks(text, F.col(entities_col), F.col(lookup_col)["terms"])
        )
        .withColumns(output_cols)
        .drop(lookup_col, entities_col, masks_col)
    )


def compute_term_disclosures(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Return each `term` whose maximum `disclosure` of any entity reaches `policy.generalise_at`.

    All frequencies are exact document counts. An entity that appears in every document has zero
    information content, so no term discloses it.
    """
    text = text_or_empty(text_col)
    texts = materialize(_texts_with_entities(docs, text, policy), "entity-texts")
    doc_count = docs.count()
    info_content = F.log(doc_count / F.col("entity_docs"))

    # Above this document frequency, a term can't reach the threshold even if it appears in every
    # document that contains the entity.
    max_doc_freq = (
        F.col("entity_docs")
        * F.exp((1 - policy.generalise_at) * info_content)
        * _ROUNDING_ROOM
    )
    mentions = materialize(
        _merge_entity_mentions(texts).withColumn("reach", max_doc_freq), "mentions"
    )

    doc_terms = prefilter_by_keys(
        _explode_terms(docs, text), _explode_terms(texts, F.col("text")), "term"
    )
    doc_freqs = doc_terms.groupBy("term").agg(F.count("*").alias("term_docs"))
    doc_freq_cutoff = mentions.agg(F.max("reach")).first()[0] or 0
    rare_terms = materialize(
        doc_freqs.filter(F.col("term_docs") <= doc_freq_cutoff), "terms"
    )
    candidates = materialize(
        _join_term_facts(_extract_term_spellings(texts), rare_terms), "candidates"
    )

    pairs = (
        _short_circuit_if_empty(candidates)
        .join(mentions, "content")
        .filter("term_docs <= reach")
    )
    pairs = pairs.groupBy("entity", "entity_docs", "term", "term_docs").agg(
        F.sum("copies").alias("joint_docs"),
        F.count("*").alias("texts"),
        F.bool_or(F.col("spelling") == "name").alias("is_name"),
        F.bool_or(F.col("spelling") == "possible_name").alias("may_be_name"),
    )
    weighted_joint_docs = F.col("joint_docs") * _cooccurrence_weight(doc_count, policy)
    pmi = info_content + F.log(weighted_joint_docs / F.col("term_docs"))
    disclosure = F.zeroifnull(F.try_divide(pmi, info_content))
    max_disclosures = pairs.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    return max_disclosures.filter(F.col("disclosure") >= policy.generalise_at)


def _cooccurrence_weight(doc_count: int, policy: DisclosurePolicy) -> Column:
    """Return a weight in (0, 1] that discounts a pair's co-occurrence count for chance."""
    # Laplace's rule of succession: an ordinary word would also appear in the other documents.
    n_other_docs = doc_count - F.col("term_docs")
    name_weight = F.when(F.col("is_name"), 1.0)
    name_weight = name_weight.when(
        F.col("may_be_name"), (n_other_docs + 1) / (n_other_docs + 2)
    )
    support_weight = F.least(F.try_divide("texts", F.lit(policy.min_texts)), F.lit(1.0))
    return F.greatest(name_weight, support_weight)


def _texts_with_entities(
    docs: DataFrame, text: Column, policy: DisclosurePolicy
) -> DataFrame:
    """Return each distinct `text` that has `entities`, its hash (`content`) and count (`copies`)."""

    def build_entity_key(span: Column) -> Column:
        return F.concat_ws(":", span.kind, _normalise_entity(span))

    entities = F.array_distinct(
        F.transform(_find_entity_spans(F.col("text"), policy), build_entity_key)
    )
    # Use explode to drop rows without entities; a row filter would make Spark search each text twice.
    nonempty_entities = F.explode(
        F.filter(F.array(entities), lambda keys: F.size(keys) > 0)
    )
    matched_docs = docs.select(text.alias("text")).select(
        "text", nonempty_entities.alias("entities")
    )
    return matched_docs.groupBy(F.xxhash64("text").alias("content")).agg(
        F.first("text").alias("text"),
        F.first("entities").alias("entities"),
        F.count("*").alias("copies"),
    )


def _merge_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per text and `entity`, with the entity's document frequency as `entity_docs`.

    Entities that occur in exactly the same texts have the same disclosure scores, so only one
    representative is kept. Each set of texts is fingerprinted by two hash sums, which avoids
    collecting it into a single row.
    """
    mentions = texts.select("content", "copies", F.explode("entities").alias("entity"))
    hash_sums = (
        F.sum(h.cast("decimal(28)")) for h in (F.col("content"), F.xxhash64("content"))
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"), F.struct(*hash_sums).alias("text_set")
    )
    merged = entities.groupBy("text_set", "entity_docs").agg(
        F.min("entity").alias("entity")
    )
    merged = materialize(merged.drop("text_set"), "entities")
    return join_lookup(mentions, _short_circuit_if_empty(merged), "entity")


def _extract_term_spellings(texts: DataFrame) -> DataFrame:
    """Return one row per text and distinct `term`, with its most name-like `spelling` in that text."""

    def extract_lowercase_matches(pattern: str) -> Column:
        matches = F.regexp_extract_all("text", F.lit(pattern), 0)
        return F.transform(matches, lambda token: F.lower(token))

    tokenised = texts.select(
        "content",
        _distinct_terms(F.col("text")).alias("terms"),
        extract_lowercase_matches(_NAME).alias("names"),
        extract_lowercase_matches(_POSSIBLE_NAME).alias("possible"),
    )
    other_terms = F.array_except("terms", "names")
    terms_by_spelling = F.create_map(
        *(F.lit("name"), F.array_intersect("terms", "names")),
        *(F.lit("possible_name"), F.array_intersect(other_terms, "possible")),
        *(F.lit("word"), F.array_except(other_terms, "possible")),
    )
    classified = tokenised.select(
        "content", F.explode(terms_by_spelling).alias("spelling", "terms")
    )
    return classified.select("content", "spelling", F.explode("terms").alias("term"))


def _join_term_facts(uses: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Inner-join the term occurrences in `uses` to the materialized `term_stats` on `term`."""
    term_stats = _short_circuit_if_empty(term_stats)
    return join_lookup(prefilter_by_keys(uses, term_stats, "term"), term_stats, "term")


def _short_circuit_if_empty(materialized_df: DataFrame) -> DataFrame:
    """Apply `limit(0)` if the DataFrame is empty, so Spark eliminates its joins at planning time.

    If Spark only found it empty while executing a join, it would leave the other broadcasts
    running, and those fail once their scratch files have been removed.
    """
    return materialized_df.limit(0) if materialized_df.isEmpty() else materialized_df


def _normalise_entity(span: Column) -> Column:
    """Return the span's canonical value: digits only for cards and phones, otherwise lowercase."""
    digits = F.regexp_replace(span.value, "[^0-9]", "")
    return F.when(span.kind.isin("card", "phone"), digits).otherwise(
        F.lower(span.value)
    )


def _find_entity_spans(text: Column, policy: DisclosurePolicy) -> Column:
    if not policy.protected:
        return find_pii_spans(text)
    phrases = sorted(policy.protected, key=len, reverse=True)
    literals = "|".join(
        "".join(f"\\x{{{ord(char):x}}}" for char in phrase) for phrase in phrases
    )
    pattern = f"(?iu)(?<![{_TERM_CHARS}])(?:{literals})(?![{_TERM_CHARS}])"
    return F.concat(find_pii_spans(text), find_spans(text, "protected", pattern))


def _explode_terms(docs: DataFrame, text: Column, *extra_cols: Column) -> DataFrame:
    """Return one row per document and distinct `term`."""
    texts = docs.select(*extra_cols, text.alias("text"))
    return texts.withColumn("term", F.explode(_distinct_terms(F.col("text")))).drop(
        "text"
    )


def _distinct_terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _TERM_GAP)), "")


def _replacements(uses: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Build a nested `terms` map for each document: hash bucket -> term -> replacement."""
    entries = F.collect_set(F.struct("term", _replacement(policy)))
    buckets = uses.groupBy("key", _term_bucket(F.col("term")).alias("shelf"))
    buckets = buckets.agg(F.map_from_entries(entries).alias("terms"))
    terms_by_bucket = F.map_from_entries(F.collect_list(F.struct("shelf", "terms")))
    return buckets.groupBy("key").agg(terms_by_bucket.alias("terms"))


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(_SHELVES))


def _replacement(policy: DisclosurePolicy) -> Column:
    generalised = F.concat(F.left("term", F.lit(1)), F.lit("*"))
    if policy.broader:
        entries = chain.from_iterable(
            (term.lower(), hypernym) for term, hypernym in policy.broader.items()
        )
        generalised = F.coalesce(
            F.create_map(*map(F.lit, entries))[F.col("term")], generalised
        )
    return F.when(F.col("disclosure") >= policy.remove_at, REMOVED).otherwise(
        generalised
    )


def _masks(text: Column, entities: Column, replacements: Column) -> Column:
    """Return the spans to mask with their `replacement`, in text order, excluding nested spans."""

    def get_replacement(token: Column) -> Column:
        return bind(F.lower(token), lambda term: replacements[_term_bucket(term)][term])

    def build_mask(span: Column) -> Column:
        is_term = span.kind == "term"
        placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        replacement = F.when(is_term, get_replacement(span.value)).otherwise(
            placeholder
        )
        return F.struct(
            span.start.alias("start"),
            (-span.end).alias("longest_first"),
            is_term.alias("entities_first"),
            span.end.alias("end"),
            span.kind.alias("kind"),
            replacement.alias("replacement"),
        )

    def drop_nested(masks: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                masks, lambda mask, i: mask.end > F.zeroifnull(F.get(max_ends, i - 1))
            )

        return bind(prefix_scan(masks.end, F.greatest), filter_by_max_end)

    def is_risky(term: Column) -> Column:
        return F.isnotnull(get_replacement(term))

    search_text = F.when(F.isnotnull(replacements), text).otherwise("")
    term_spans = find_spans(search_text, "term", _TERM, is_risky)
    return bind(
        F.sort_array(F.transform(F.concat(entities, term_spans), build_mask)),
        drop_nested,
    )


def _apply_masks(text: Column, masks: Column) -> Column:
    def redact(chars: Column) -> Column:
        def build_segment(mask: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(masks, i - 1).end)
            return F.concat(_slice_chars(chars, prev_end, mask.start), mask.replacement)

        suffix = _slice_chars(chars, F.element_at(masks, -1).end, F.size(chars))
        return F.concat_ws("", F.transform(masks, build_segment), suffix)

    return F.when(F.size(masks) > 0, bind(F.split(text, ""), redact)).otherwise(text)


def _slice_chars(chars: Column, start: Column, end: Column) -> Column:
    """Slice a character array into a string; `substring` would rescan the text from its start."""
    return F.concat_ws("", F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))))


def _span_location(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))
