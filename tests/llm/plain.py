"""Pure Python reference implementations of the corpus operators, one text or pair at a time."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import regex

PERSONAL_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def duplicate_groups(texts, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    hashed = {
        doc_id: set(map(hash, ngrams)) for doc_id, ngrams in sets.items() if ngrams
    }

    def is_similar(left, right):
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    roots = components(
        sets, [p for p in combinations(hashed, 2) if is_similar(*map(hashed.get, p))]
    )
    return {(i, len(sets[i]), roots[i], i == roots[i]) for i in sets}


def personal_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()]
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
            return 16 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PERSONAL_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def name_similarity(text, term, n_docs_without_term):
    score = 0
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text):
        if match[0].lower() == term and regex.match(r"[\p{Lu}\p{Lt}\p{Lo}]", match[0]):
            context = text[: match.start() + 1][-3:]
            if regex.fullmatch(r"[\p{L}\p{M}\p{N},;][\t\p{Zs}][\p{Lu}\p{Lt}]", context):
                return 1
            score = (n_docs_without_term + 1) / (n_docs_without_term + 2)
    return score


def term_disclosures(texts, min_texts):
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    for text in (text or "" for text in texts):
        terms = {term.lower() for term in regex.findall(r"[\p{L}\p{M}\p{N}]+", text)}
        entities = set()
        for kind, start, end in personal_spans(text):
            value = text[start:end].lower()
            entity = kind, (
                re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value
            )
            entities.add(entity)
        term_doc_freq.update(terms)
        entity_doc_freq.update(entities)
        for pair in product(entities, terms):
            cooccurrences[pair].append(text)

    max_scores = {}
    for (entity, term), pair_texts in cooccurrences.items():
        n_docs_without_term = len(texts) - term_doc_freq[term]
        name_score = max(
            name_similarity(text, term, n_docs_without_term) for text in pair_texts
        )
        weighted_count = len(pair_texts) * max(
            name_score, min(len(set(pair_texts)) / min_texts, 1)
        )
        prior = entity_doc_freq[entity] / len(texts)
        score = math.log(weighted_count / term_doc_freq[term] / prior) / -math.log(
            prior
        )
        max_scores[term] = max(score, max_scores.get(term, score))
    return max_scores


def base_measures(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    }


def source_targets(sizes, weights, scale, max_repeats):
    capped = set()
    while True:
        remaining_budget = scale * sum(sizes) - sum(
            max_repeats * sizes[i] for i in capped
        )
        uncapped_weight = (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        targets = [
            (
                max_repeats * size
                if i in capped
                else remaining_budget * weights[i] / uncapped_weight
            )
            for i, size in enumerate(sizes)
        ]
        over_cap = {
            i for i, size in enumerate(sizes) if targets[i] > max_repeats * size
        }
        if not over_cap:
            return targets
        capped |= over_cap
