"""Text normalization, so that homoglyphs and leetspeak cannot be used to evade word matching."""

import re
import unicodedata
from dataclasses import dataclass

import numpy as np

# Maps each Latin letter to its Cyrillic, Greek and small-capital homoglyphs, in upper and lower case.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "ВΒʙ",
    "c": "сСᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һНΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУΥʏ",
    "z": "Ζᴢ",
}

# Leetspeak substitutions. Symbols are replaced only when followed by a letter or digit.
DIGIT_TO_LETTER = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_TO_LETTER = {"@": "a", "$": "s"}

_SYMBOL_PATTERN = re.compile(r"[@$](?=[^\W_])")
_INVISIBLE = 0
_SPACE = ord(" ")
_TABLE_SIZE = 0x20000


@dataclass(frozen=True)
class Folding:
    """Normalizes text with a code point lookup ``table``. Code points beyond it are caseless and left unchanged."""

    table: np.ndarray

    @classmethod
    def standard(cls) -> "Folding":
        """Build a table that lowercases, maps homoglyphs to Latin, drops invisible characters and blanks punctuation."""
        to_latin = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }
        # Both cases of a letter must normalize alike; if they resemble different letters, lowercase takes precedence.
        to_latin = (
            {
                glyph.lower(): letter
                for glyph, letter in to_latin.items()
                if glyph.isupper()
            }
            | to_latin
            | DIGIT_TO_LETTER
        )

        def normalize_char(char: str) -> int:
            category = unicodedata.category(char)
            lowercase = char.lower()[0]
            if category == "Cf":
                return _INVISIBLE
            return (
                ord(to_latin.get(lowercase, lowercase))
                if category[0] in "LMN"
                else _SPACE
            )

        return cls(
            np.array(
                [normalize_char(chr(code_point)) for code_point in range(_TABLE_SIZE)],
                "<u4",
            )
        )

    def __call__(self, text: str) -> str:
        """Return the normalized words of ``text``, separated by single spaces and padded with a space at each end."""
        normalized = _SYMBOL_PATTERN.sub(
            lambda match: SYMBOL_TO_LETTER[match[0]],
            unicodedata.normalize("NFKC", text),
        )
        code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), "<u4")
        code_points = np.where(
            code_points < _TABLE_SIZE,
            self.table.take(code_points, mode="clip"),
            code_points,
        )
        code_points = code_points[code_points != _INVISIBLE]
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        return code_points[keep_mask].tobytes().decode("utf-32-le")
