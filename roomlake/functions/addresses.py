"""District extraction, normalization and tokenization for free-text addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomlake.vocabulary import DISTRICTS, OTHER_DISTRICT

# Base code points of the conjoining Hangul jamo and the precomposed syllable block.
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_NO_TAIL = 0x11A7
_FIRST_SYLLABLE = 0xAC00
_VOWELS, _TAILS = 21, 28
_DECOMPOSED_HANGUL_SYLLABLE = r"[ᄀ-ᄒ][ᅡ-ᅵ][ᆨ-ᇂ]?"


def extract_district(address_col: str) -> Column:
    """Return the first entry of ``DISTRICTS`` found in the address column, or null.

    The city is not checked, so a district with the same name in another city also matches.
    """
    cases = " ".join(
        f"WHEN contains({address_col}, '{name}') THEN '{name}'" for name in DISTRICTS
    )
    return F.expr(f"CASE {cases} END")


def extract_district_or_other(address_col: str) -> Column:
    """Like ``extract_district``, but fall back to ``OTHER_DISTRICT`` if nothing matches."""
    return F.coalesce(extract_district(address_col), F.lit(OTHER_DISTRICT))


def replace_commas(address: Column) -> Column:
    """Replace commas with spaces to produce the serving format of an address."""
    return F.replace(address, F.lit(","), F.lit(" "))


def tokenize_address(address: Column) -> Column:
    """Split an address on spaces into distinct, non-empty tokens."""
    return F.array_remove(F.array_distinct(F.split(address, " ")), "")


def composed_hangul(text: Column) -> Column:
    """Compose decomposed Hangul jamo, which some keyboards produce, into syllables."""

    def compose_syllable(jamo: Column) -> Column:
        lead, vowel, tail = (F.ascii(F.substring(jamo, pos, 1)) for pos in (1, 2, 3))
        offset = ((lead - _FIRST_LEAD) * _VOWELS + vowel - _FIRST_VOWEL) * _TAILS
        code_point = _FIRST_SYLLABLE + offset + F.greatest(tail - _NO_TAIL, F.lit(0))
        composed = F.decode(F.unhex(F.hex(code_point)), "UTF-16BE")
        return F.when(jamo.rlike(_DECOMPOSED_HANGUL_SYLLABLE), composed).otherwise(jamo)

    segments = F.regexp_extract_all(
        text, F.lit(f"(?s){_DECOMPOSED_HANGUL_SYLLABLE}|."), 0
    )
    normalized = F.array_join(F.transform(segments, compose_syllable), "")
    return F.when(text.rlike(_DECOMPOSED_HANGUL_SYLLABLE), normalized).otherwise(text)
