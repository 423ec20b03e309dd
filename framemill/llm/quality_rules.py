"""Rule-based line and document filtering, using only built-in Spark functions.

Everything is computed per row, so the plan is a single scan with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.llm.columns import (
    bind,
    split_nonblank_lines,
    index_range,
    text_or_empty,
    trimmed,
    words,
)
from framemill.llm.keys import unique_column_name

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Lowercase phrases that identify a short line as a boilerplate site notice.
NOTICE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
    "©",
)

# Lowercase link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOL = "[#*$%&|<>]"
_MENU_SEPARATOR = "[|>›·•]"
_REPEATED_PUNCTUATION = "[!?#*$%&~=]{2,}+"
_TERMINAL_PUNCTUATION = ".!?…。！？؟।"
_CLOSING_PUNCTUATION = "\"')]»“”’」 "


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds and phrase lists for filtering lines and documents."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_loss: float = 0.5
    max_marks_per_word: float = 0.2
    max_notice_words: int = 40
    min_prose_words: int = 10
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def clean_lines(
    docs: DataFrame, rules: CleaningRules = CleaningRules(), text_col: str = "text"
) -> DataFrame:
    """Remove lines that violate a rule, and flag documents that lose too much text as rejected.

    A line is counted under the first rule it violates:

    - navigation: it is a navigation label, or has multiple menu separators at a density above
      `max_marks_per_word`;
    - boilerplate: it contains a notice phrase and has at most `max_notice_words` words;
    - punctuation: runs of punctuation such as `!!` exceed the same density limit, or it lacks
      terminal punctuation. A line of at least `min_prose_words` words with a sentence boundary
      anywhere is treated as truncated prose and kept.

    Adds the following columns, of which the first six describe the original text:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by repeated n-grams of `repeat_window` words;
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them repeated;
    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines` and `cleaned_text`;
    - `lost_share`: the fraction of `word_chars` in the removed lines;
    - `kept`: not `base_failed`, and `lost_share` is at most `max_loss`.

    Null or empty text has all counts 0 and is rejected. Rows are evaluated independently, so
    duplicate rows and null ids need no special handling. Empty input produces empty output.
    """
    text = text_or_empty(text_col)
    lines_col = unique_column_name(docs, "lines")
    metrics_col = unique_column_name(docs, "measures")
    lines = F.col(lines_col)
    metrics = F.col(metrics_col)

    too_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | too_repetitive
    loss_ratio = metrics.lost_chars / F.greatest(metrics.word_chars, F.lit(1))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    output_cols = {
        **{name: metrics[name] for name in count_cols},
        "base_failed": base_failed,
        "kept": ~base_failed & (loss_ratio <= rules.max_loss),
        **{f"n_{rule}_lines": _count_violations(lines, rule) for rule in LINE_RULES},
        "lost_share": loss_ratio,
        "cleaned_text": F.array_join(
            F.filter(lines, lambda line: F.isnull(line.rule)).text, "\n"
        ),
    }
    return (
        docs.withColumn(
            lines_col,
            F.transform(
                split_nonblank_lines(text), lambda line: _evaluate_line(line, rules)
            ),
        )
        .withColumn(metrics_col, _compute_metrics(text, lines, rules.repeat_window))
        .withColumns(output_cols)
        .drop(lines_col, metrics_col)
    )


def _evaluate_line(line: Column, rules: CleaningRules) -> Column:
    """Return a struct of the line's `text`, `words`, word `chars` and violated `rule`, if any."""

    def build_line_struct(line_words: Column) -> Column:
        rule = bind(
            trimmed(line),
            lambda stripped: _first_violated_rule(stripped, F.size(line_words), rules),
        )
        return F.struct(
            line.alias("text"),
            line_words.alias("words"),
            F.length(F.concat_ws("", line_words)).alias("chars"),
            rule.alias("rule"),
        )

    return bind(words(line), build_line_struct)


def _first_violated_rule(line: Column, n_words: Column, rules: CleaningRules) -> Column:
    def exceeds_max_density(pattern: str) -> Column:
        max_matches = F.greatest(n_words * rules.max_marks_per_word, F.lit(1))
        return F.regexp_count(line, F.lit(pattern)) > max_matches

    def has_notice(lowercase_line: Column) -> Column:
        phrases = F.lit(list(rules.notice_phrases)).cast("array<string>")
        return F.exists(phrases, lambda phrase: F.contains(lowercase_line, phrase))

    is_short = n_words < rules.min_prose_words
    label = F.lower(F.rtrim(line, F.lit(_TERMINAL_PUNCTUATION + _CLOSING_PUNCTUATION)))
    is_nav_label = is_short & label.isin(list(rules.navigation_labels))
    last_char = F.right(F.rtrim(line, F.lit(_CLOSING_PUNCTUATION)), F.lit(1))
    is_prose = last_char.isin(*_TERMINAL_PUNCTUATION) | (
        ~is_short & line.rlike(f"[{_TERMINAL_PUNCTUATION}] ")
    )
    return (
        F.when(n_words == 0, F.lit(None).cast("string"))
        .when(is_nav_label | exceeds_max_density(_MENU_SEPARATOR), "navigation")
        .when(
            (n_words <= rules.max_notice_words) & bind(F.lower(line), has_notice),
            "boilerplate",
        )
        .when(~is_prose | exceeds_max_density(_REPEATED_PUNCTUATION), "punctuation")
    )


def _compute_metrics(text: Column, lines: Column, repeat_window: int) -> Column:
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "")
    metrics = {
        "n_words": _array_sum(F.transform(lines, lambda line: F.size(line.words))),
        "word_chars": _array_sum(lines.chars),
        "lost_chars": _array_sum(
            F.filter(lines, lambda line: F.isnotnull(line.rule)).chars
        ),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": bind(nonblank_lines, _count_duplicates),
        "n_repeat_words": bind(
            F.flatten(lines.words),
            lambda all_words: _count_repeated_words(all_words, repeat_window),
        ),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    starts = index_range(F.size(all_words) - ngram_size + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(all_words, start + 1, ngram_size)

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("run"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.run.isin(
                F.get(sorted_ngrams, i - 1).run, F.get(sorted_ngrams, i + 1).run
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(duplicate_starts, i + 1) - start, F.lit(ngram_size))

        return _array_sum(F.transform(duplicate_starts, count_non_overlapping))

    # Fast path: if all hashes are distinct, no n-gram repeats. This skips the sort for most texts.
    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    exact_count = bind(
        bind(F.sort_array(F.transform(starts, build_entry)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(bind(hashes, _count_duplicates) == 0, 0).otherwise(exact_count)


def _count_violations(lines: Column, rule: str) -> Column:
    return F.size(F.filter(lines, lambda line: line.rule == rule)).cast("long")


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
