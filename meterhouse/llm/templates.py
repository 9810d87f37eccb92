"""Normalize text into a *template* by replacing numbers, names and units with typed placeholders.

A multi-word value becomes a single placeholder, and an amount always precedes its unit, so "Tom
pays $20" and "Mary Jane pays thirty-five dollars" have the same template. Names are detected by
capitalisation, and units and spelled-out numbers by short English word lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace, when

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and currency. Plurals ending in "s" also match.
_UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
    milligram gram kilogram tonne ton ounce pound milliliter liter millilitre litre pint gallon
    second minute hour day week month year cent dollar euro degree
""".split()

# Unit symbols, abbreviations and irregular forms.
_UNIT_SYMBOLS = """
    $ € £ ¥ % ° percent mm cm km inch inches foot feet ft mg kg lb lbs oz ml sec min hr hrs mph kph
    yen usd eur gbp
""".split()

# Common English sentence-initial words that should not be treated as names.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how i if in is it its let of on or she so solve suppose that the their
    then there these they this to was we were what when where which who why will with you
""".split()

_UNITS = [*_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS), *_UNIT_SYMBOLS]

# Scripts that are written without spaces: Thai and Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿\x{20000}-\x{323AF}"

_LETTER = rf"[\p{{LC}}[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]"
_ANY_NUMBER_WORD = f"(?i:{'|'.join(_NUMBER_WORDS)})"
_NUMBER_WORD = f"{_ANY_NUMBER_WORD}(?!{_LETTER})"
_NUMERAL = rf"[0-9]++(?:[.,][0-9]++)*+(?: {_NUMBER_WORD})*+"
_CAPITALISED = rf"\p{{Lu}}\p{{Ll}}{_LETTER}*+"
_NON_NAME_WORD = f"(?i:{'|'.join([*_SENTENCE_STARTERS, *_NUMBER_WORDS])})(?!{_LETTER})"
_NAME_WORD = f"(?!{_NON_NAME_WORD}){_CAPITALISED}"
# A spelled-out number continues only after a tens word ("twenty") or before a multiplier
# ("hundred"). Check that first to avoid matching every word against the full number list.
_REST_OF_NUMBER = (
    "(?i:(?<=ty)|(?= (?:hundred|thousand|[mb]illion|dozen)))"
    rf"(?<=\b{_ANY_NUMBER_WORD})(?:[ -]{_NUMBER_WORD})++"
)

# Token patterns in order of precedence. Unmatched punctuation is dropped.
_TOKEN = "|".join(
    [
        rf"(?={_CAPITALISED}[ -]\p{{Lu}}){_NAME_WORD}(?:[ -]{_NAME_WORD})*+",
        f"{_LETTER}++(?:{_REST_OF_NUMBER})?+",
        _NUMERAL,
        rf"[\p{{Sc}}%°{_UNSPACED_SCRIPTS}]",
    ]
)


def tokens(text: Column) -> Column:
    """Tokenize text into words, values and unit symbols. Unspaced scripts are split by character."""
    normalized_text = regexp_replace(
        text, rf"(\p{{Sc}})(?<![0-9].)({_NUMERAL})", " $2$1 "
    )
    # Most non-matching positions are spaces, so reject those early with a single lookahead.
    return regexp_extract_all(normalized_text, lit(f"(?! )(?:{_TOKEN})"), 0)


def placeholder(token: Column, lowered: Column) -> Column:
    """Return the token's typed placeholder, or the lowercased token if none applies."""
    is_phrase = token.contains(" ") | token.contains("-")
    # Digits sort before ":" and "a". The first branch is a fast path, as most tokens are plain words.
    is_number_or_unit = lowered.isin([*_NUMBER_WORDS, *_UNITS])
    is_spelled_number = lowered.isin(_NUMBER_WORDS) | (
        is_phrase & token.rlike(f"^{_NUMBER_WORD}")
    )
    return (
        when(
            (token == lowered) & (token >= "a") & ~is_number_or_unit & ~is_phrase,
            lowered,
        )
        .when(((token >= "0") & (token < ":")) | is_spelled_number, NUMBER)
        .when(lowered.isin(_UNITS), UNIT)
        .when((token != lowered) & ~lowered.isin(_SENTENCE_STARTERS), NAME)
        .otherwise(lowered)
    )
