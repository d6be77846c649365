"""Text expressions: name normalising, coordinate parsing, menu tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed from menu tokens (French articles, prepositions, conjunctions).
MENU_STOPWORDS = ["de", "du", "des", "d", "la", "le", "les", "l", "et", "à", "au",
                  "aux", "en", "un", "une", "avec"]

# Keyword lists for menu flags; a flag is set when the text contains any keyword.
MENU_KEYWORDS = {
    "meat": ["boeuf", "bœuf", "veau", "agneau", "dinde", "poulet", "porc", "jambon",
             "saucisse", "steak", "bourguignon"],
    "pork": ["porc", "jambon", "saucisse", "lardons"],
    "greens": ["haricots", "épinards", "brocolis", "petits pois", "carottes",
               "ratatouille", "salade"],
    "organic": ["bio"],
    "fries": ["frites"],
    "fish": ["poisson", "colin", "cabillaud", "saumon", "thon"],
}

# Accented letters and their plain forms, for accent-free terms.
ACCENT_FROM = "àâäáãåçéèêëíìîïñóòôöõúùûüýÿ"
ACCENT_TO = "aaaaaaceeeeiiiinooooouuuuyy"
LIGATURES = {"œ": "oe", "æ": "ae"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_last_word(c: Column | str) -> Column:
    """Remove the last space and what follows it; one-word values are unchanged."""
    return F.regexp_replace(_col(c), r" [^ ]*$", "")


def signed_numbers(c: Column | str) -> Column:
    """All signed decimal numbers in the text, as strings."""
    return F.regexp_extract_all(_col(c), F.lit(r"(-?\d+(?:\.\d+)?)"), 1)


def coordinate(c: Column | str, index: int, places: int = 4) -> Column:
    """The ``index``-th (0-based) signed number of a ``[lon,lat]`` text, rounded.

    NULL unless the text holds at least two numbers.
    """
    nums = signed_numbers(c)
    value = F.try_element_at(nums, F.lit(index + 1)).try_cast("double")
    return F.when(F.size(nums) >= 2, F.round(value, places))


def clean_tokens(c: Column | str, stopwords: list[str] = MENU_STOPWORDS) -> Column:
    """Tokens of a dish text: digits and ``()[]{}./`` deleted, lower-cased,
    maximal runs of Unicode letters, digits and underscores, stop words removed.
    Repeats are kept; NULL text gives an empty array."""
    text = F.lower(F.regexp_replace(_col(c), r"[0-9()\[\]{}./]", ""))
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{N}_]+)"), 1)
    stop = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def strip_accents(c: Column | str) -> Column:
    """Replace accented letters by plain ones and split ligatures (œ to oe)."""
    out = F.translate(_col(c), ACCENT_FROM, ACCENT_TO)
    for lig, plain in LIGATURES.items():
        out = F.replace(out, F.lit(lig), F.lit(plain))
    return out


def contains_any(c: Column | str, keywords: list[str]) -> Column:
    """1 when the text contains any keyword, else 0; NULL text gives 0."""
    if not keywords or any(k == "" for k in keywords):
        raise ValueError("keyword lists must be non-empty and hold no empty keyword")
    text = _col(c)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | F.coalesce(F.contains(text, F.lit(k)), F.lit(False))
    return hit.cast("int")
