"""Generators for synthetic words and texts. All languages here are fictional."""

from __future__ import annotations

import random

SYLLABLES = {
    "aa": "ka mi to ra su ne ho yu shi wa".split(),
    "bb": "str ung ach ver tz keit ol berg dü pf".split(),
    "cc": "eau que lé oir ment ç ville aux ê gn".split(),
}


def words(seed: object, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed: object, count: int = 60, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by unique tokens."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)
