"""Normalize obfuscated spellings (homoglyphs, leetspeak, invisible characters) used to evade word filters."""

from __future__ import annotations

import re
import unicodedata

# For each Latin letter, the Cyrillic, Greek and small-capital letters that look like it.
HOMOGLYPHS = {
    "a": "АаΑαɑᴀ",
    "b": "ВвΒβʙ",
    "c": "Ссᴄ",
    "d": "Ԁԁᴅ",
    "e": "ЕеΕεᴇ",
    "g": "ɡɢ",
    "h": "НнҺһΗʜ",
    "i": "ІіΙιıɪ",
    "j": "Јјᴊ",
    "k": "КкΚκᴋ",
    "l": "ӏʟ",
    "m": "МмΜᴍ",
    "n": "Νηɴ",
    "o": "ОоΟοᴏ",
    "p": "РрΡρᴘ",
    "q": "Ԛԛ",
    "r": "ʀ",
    "s": "Ѕѕꜱ",
    "t": "ТтΤτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "Ԝԝᴡ",
    "x": "ХхΧχ",
    "y": "УуΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak digits and symbols, aligned by position with the letters they represent inside a word.
LEET_CHARS = "01345789@$!"
LEET_REPLACEMENTS = "oieastbgasi"
# Soft hyphen, zero-width space, non-joiner and joiner, word joiner, and byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_GLYPH_REPLACEMENTS = {
    glyph: letter
    for letter, glyphs in {**HOMOGLYPHS, "": INVISIBLE_CHARS}.items()
    for glyph in glyphs
}
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_GLYPH_REPLACEMENTS)}]")
_LEET_RUN_PATTERN = re.compile(f"[0-9{LEET_CHARS}]+")
_LEET_TRANSLATION = str.maketrans(LEET_CHARS, LEET_REPLACEMENTS)
# Non-ASCII punctuation and symbols: Latin-1, the general blocks, CJK, and emoji with their variation selector.
_UNICODE_SYMBOL_PATTERN = re.compile(
    "[\x80-\xbf\xd7\xf7\u2000-\u2bff\u3000-\u3003\u3008-\u301f\ufe0f\U0001f000-\U0001faff]"
)
_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def normalize_text(text: str) -> str:
    """Return ``text`` as deobfuscated, lowercase, single-spaced words. Accents and standalone numbers are preserved."""
    if not text.isascii():
        text = _OBFUSCATION_PATTERN.sub(
            lambda match: _GLYPH_REPLACEMENTS[match[0]],
            unicodedata.normalize("NFKC", text),
        )
        text = _UNICODE_SYMBOL_PATTERN.sub(" ", text)
    if any(char in text for char in LEET_CHARS):
        text = _LEET_RUN_PATTERN.sub(_decode_leet_run, text)
    return b" ".join(
        text.lower().encode().translate(_SYMBOLS_TO_SPACES).split()
    ).decode()


def _decode_leet_run(run: re.Match) -> str:
    """Decode a leetspeak run between letters. At a word edge, skip ``!`` and decode only 1-2 characters or all-digit runs."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    if follows_letter and precedes_letter:
        return run[0].translate(_LEET_TRANSLATION)
    if (follows_letter or precedes_letter) and (
        len(run[0].strip("!")) <= 2 or run[0].strip("!").isdigit()
    ):
        return run[0].replace("!", " ").translate(_LEET_TRANSLATION)
    return run[0]
