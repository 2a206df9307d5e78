"""Small made-up corpora for the tests of the corpus operators."""

import random

WORDS = [a + b for a in ("ta", "ro", "mi", "Kel", "sù", "9x") for b in ("", "n", "ra", "-lo", "é.", "st")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts() -> list:
    """Null, empty and blank texts, one word, odd white space, no white space, a long text."""
    return [None, "", "  \n\t ", "ta", "ta\x0bro\r\n\nTA  ro ", "x" * 5000, "ta ro " * 30_000]
