"""Invented sentences that tests build their rows from."""

from __future__ import annotations

import random

import pytest

WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass über".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce sont été avec être à où déjà".split(),
}


@pytest.fixture(scope="session")
def sentences():
    """sentences(lang, n, seed): n invented words in the manner of a language."""

    def build(lang: str, n: int, seed: int) -> str:
        rng = random.Random(f"{lang}{n}{seed}")
        return " ".join(rng.choice(WORDS[lang]) for _ in range(n))

    return build
