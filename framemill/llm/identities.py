"""Counterfactual text generation by swapping identity terms."""

import re
from collections.abc import Sequence

# Identity terms by category. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
)


class IdentitySwapper:
    """Replaces each identity term with another term from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.lower(): [*group[i + 1 :], *group[:i]]
            for group in groups
            if len(group) > 1
            for i, term in enumerate(group)
        }

    @property
    def terms(self) -> list[str]:
        return list(self._others)

    def swap(self, text: str, variant: int) -> str:
        """Swap every identity term in `text`; `variant` selects which replacement is used."""

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower())
            return (
                alternatives[variant % len(alternatives)] if alternatives else match[0]
            )

        return re.sub(r"[^\W\d_]+", replace_term, text)
