"""Synthetic text generators and a reference paragraph splitter for the tests."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "né", "ru", "ta", "ve", "zo", "pü", "si", "da", "go"]


def words(seed: object, count: int) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_random_text(seed: object, count: int) -> str:
    """Generate a single line of random words."""
    return " ".join(words(seed, count))


def mutate_text(text: str, num_changes: int, seed: object) -> str:
    """Replace `num_changes` randomly chosen words with unique tokens."""
    tokens = text.split()
    for position in random.Random(str(seed)).sample(range(len(tokens)), num_changes):
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def split_paragraphs(text: str, chunk_chars: int = 256) -> set[str]:
    """Return the distinct trimmed lines, splitting long ones at sentence boundaries in a character scan."""
    paragraphs, chunk = set(), ""
    for char, next_char in zip(text, text[1:] + "\n"):
        chunk = (chunk + char).lstrip(" \t\r\n")
        ends_sentence = char in "。！？" or (char in ".!?" and next_char in " \t")
        if next_char == "\n" or (ends_sentence and len(chunk) > chunk_chars):
            paragraphs.add(chunk.rstrip(" \t\r"))
            chunk = ""
    return paragraphs - {""}
