"""Synthetic test data: generated prose, low-quality text and edge-case strings."""

from __future__ import annotations

import random
import re
import string

_SYLLABLES = ("ka", "to", "mi", "ren", "sol", "é", "ü", "ba", "nd", "ing")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "a b a b a b a b",
    "line\nline\n \n \nline\r\nLINE\nline",
    "no\u00a0break\u2003here\x1c\x85 \u3000 end ",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 \u0301x ＡＢ",
    "😀😀 𝒳 #*$%&|<> \x00 nul",
    "it's we'LL 'tis o''clock 12,345.6 x²",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "中文没有空格。日本語のテキスト、한국어 текст, ещё",
    "  lead  double   triple \n\n tail  ",
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    words = []
    while len(words) < n_words:
        ranks = [int(10 ** rng.uniform(0, 3)) for _ in range(rng.randint(4, 12))]
        sentence = " ".join(
            "".join(_SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks
        )
        words += f"{sentence.capitalize()}.".split()
    return " ".join(words[:n_words])


def make_low_quality_text(seed: int, n_words: int = 120) -> str:
    """Generate symbol-heavy, all-caps or navigation-menu text, depending on the seed."""
    words = prose(seed, n_words).split()
    return ("### ".join(words), "!! ".join(words).upper(), " | ".join(words))[seed % 3]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").translate(_TO_LOWER))
