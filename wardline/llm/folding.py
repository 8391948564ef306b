"""Normalize text into lower-case tokens, reversing common obfuscations such as homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Map Cyrillic and Greek letters to their Latin lookalikes.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁһ", "abekmhopctyxsijdh")),
    **dict(zip("αβεικνορτυχω", "abeikvoptuxw")),
    **dict(zip("ΖΗΜΝΥ", "zhmny")),
    "ı": "i",
}
# Leetspeak substitutions. "1" is left unmapped because it can mean either "i" or "l".
DIGITS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
SYMBOLS = {"@": "a", "$": "s", "!": "i"}

# Treat a symbol as a letter only if it precedes a letter, and "!" only if it is between two letters.
_SYMBOLS_IN_WORDS_PATTERN = re.compile(r"[@$!](?<![\W_]!)(?<!^!)[@$!]{0,2}(?=[^\W_])")
_SYMBOL_TABLE = str.maketrans(SYMBOLS)


class _LazyFoldingTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        folded = ""
        for char in HOMOGLYPHS.get(chr(code), chr(code)).casefold():
            category = unicodedata.category(char)
            if category[0] in "LN" or category == "Mc":
                letter = HOMOGLYPHS.get(char, char)
                folded += DIGITS.get(letter, letter)
            elif category not in ("Mn", "Me", "Cf"):
                folded += " "
        self[code] = folded
        return folded


_FOLDING_TABLE = _LazyFoldingTable()


def fold_and_tokenize(content: str | None) -> list[str]:
    """Tokenize text, folding case, styled letters, homoglyphs and leetspeak, and dropping uncomposed marks and invisible characters."""
    normalized = unicodedata.normalize("NFKC", content or "")
    substituted = _SYMBOLS_IN_WORDS_PATTERN.sub(
        lambda match: match[0].translate(_SYMBOL_TABLE), normalized
    )
    return substituted.translate(_FOLDING_TABLE).split()


def to_skeleton(folded: str) -> str:
    """Map "1" and "l" to "i" in folded text so that a single search matches every variant."""
    return folded.replace("1", "i").replace("l", "i")


def is_confusable_match(left: str, right: str) -> bool:
    """Return whether two texts with the same skeleton match, treating each "1" as either "i" or "l"."""
    return all(
        left_char == right_char or "1" in (left_char, right_char)
        for left_char, right_char in zip(left, right)
    )
