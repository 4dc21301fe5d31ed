"""Text column expressions: lengths, character classes, cleaning, tokens, scripts.

Everything is a built-in Spark expression (regular expressions, higher-order
array functions, ``translate``), so text features run JVM-side in codegen and
never ship rows to Python. Java regular expressions are ASCII-only for ``\\w``,
``\\b`` and ``\\s`` unless told otherwise, so Unicode classes are spelled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default Russian stop words removed before counting terms.
STOP_WORDS = ["и", "в", "на", "с", "не", "для", "по", "от", "к", "за",
              "или", "все", "есть", "без", "что", "это"]

# Look-alike letter pairs between Cyrillic and Latin (Cyrillic first, Latin second).
LOOKALIKE_PAIRS = [("а", "a"), ("у", "y"), ("к", "k"), ("е", "e"), ("н", "h"),
                   ("г", "r"), ("х", "x"), ("в", "b"), ("р", "p"), ("о", "o"),
                   ("с", "c"), ("м", "m"), ("т", "t")]
_CYR_PAIR = "".join(c for c, _ in LOOKALIKE_PAIRS)
_LAT_PAIR = "".join(l for _, l in LOOKALIKE_PAIRS)

WORD_TOKEN = r"[\p{L}\p{N}_]+"        # letters, digits and underscore, Unicode-aware
ALNUM_TOKEN = r"[\p{L}\p{N}]+"        # letters and digits
WHITE_SPACE = r"(?U)\s+"              # runs of white space, no-break spaces included
NON_WS = r"(?U)\S+"                   # maximal runs of non-whitespace
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"     # separators between word tokens

PUNCT = r"[!-/:-@\[-`{-~]"            # ASCII punctuation
DIGIT = r"\p{Nd}"
UPPER = r"[A-Z]"
ASCII = r"[\x{0}-\x{7F}]"
BLANK = r"[ \t]"


def _count(c: Column, pattern: str) -> Column:
    return F.regexp_count(c, F.lit(pattern)).cast("int")


def text_length_columns(c: Column) -> dict[str, Column]:
    """Characters, three word counts, distinct words and lexical diversity of a text.

    ``words_ws`` counts runs of non-whitespace, ``words_space`` the pieces of a
    split on single spaces (empty pieces included), ``words_sep`` separator
    runs plus one. A null text gives nulls.
    """
    words_ws = _count(c, NON_WS)
    n_distinct = F.size(F.array_distinct(F.regexp_extract_all(c, F.lit(NON_WS), 0)))
    return {
        "n_chars": F.length(c).cast("int"),
        "words_ws": words_ws,
        "words_space": F.when(c.isNotNull(), F.size(F.split(c, " ", -1))).cast("int"),
        "words_sep": (_count(c, NON_WORD_RUN) + 1).cast("int"),
        "n_distinct": F.when(c.isNotNull(), n_distinct).cast("int"),
        "diversity": F.try_divide(100.0 * n_distinct, words_ws.cast("double")),
    }


def char_class_columns(c: Column) -> dict[str, Column]:
    """Counts, runs (2+ in a row) and shares of character classes, plus newlines."""
    n_chars = F.length(c).cast("int")
    out: dict[str, Column] = {"n_chars": n_chars}
    classes = {"punct": PUNCT, "digit": DIGIT, "upper": UPPER, "ascii": ASCII, "blank": BLANK}
    for name, pat in classes.items():
        out[f"n_{name}"] = _count(c, pat)
    for name in ("punct", "digit", "upper", "ascii"):
        out[f"runs_{name}"] = _count(c, f"{classes[name]}{{2,}}")
    for name in ("punct", "digit", "upper", "ascii"):
        out[f"share_{name}"] = F.try_divide(out[f"n_{name}"].cast("double"), n_chars.cast("double"))
    out["n_newlines"] = _count(c, r"\n")
    return out


def clean_letters(c: Column) -> Column:
    """Lower-case, non-letters to spaces, whitespace collapsed, trimmed. Idempotent."""
    x = F.regexp_replace(F.lower(c), r"[^\p{L}]", " ")
    return F.trim(F.regexp_replace(x, " +", " "))


def clean_text(c: Column, mode: str = "letters", symbols: str = "") -> Column:
    """Text cleaned in one of several ways.

    ``letters``: non-letters become spaces; ``symbols``: delete the listed
    characters; ``latin_cyrillic``: keep Latin, Cyrillic, digits and the dot;
    ``no_punct``: delete ASCII punctuation. All lower-case and collapse spaces.
    """
    if mode == "letters":
        return clean_letters(c)
    x = F.lower(c)
    if mode == "symbols":
        x = F.translate(x, symbols, "")
    elif mode == "latin_cyrillic":
        x = F.regexp_replace(x, r"[^a-zа-яё0-9.]", " ")
    elif mode == "no_punct":
        x = F.regexp_replace(x, PUNCT, "")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return F.trim(F.regexp_replace(x, WHITE_SPACE, " "))


def normalize_text(c: Column) -> Column:
    """Fold ё and ², and turn a dot between two digits into a comma."""
    x = F.translate(c, "ёЁ²", "еЕ2")
    return F.regexp_replace(x, r"(?<=[0-9])\.(?=[0-9])", ",")


def sentences(c: Column) -> Column:
    """Normalised, lower-cased, space-collapsed sentences of a text (empties dropped)."""
    pieces = F.split(normalize_text(c), r"[.!?;\n]", -1)
    cleaned = F.transform(pieces, lambda s: F.trim(F.regexp_replace(F.lower(s), WHITE_SPACE, " ")))
    return F.filter(cleaned, lambda s: s != "")


#: Abbreviations whose dot ends no sentence: units, money, rooms, addresses, people.
ABBREVIATIONS = ["мм", "см", "м", "км", "мл", "л", "г", "кг", "т", "лит", "р", "руб", "сот", "га", "шт", "ш", "дб", "вт",
                 "ул", "пр", "д", "кв", "чел", "жен", "муж", "тыс", "др"]


def corpus_sentences(c: Column) -> Column:
    """Sentences of letters a-z and а-я, digits and single spaces, in lower case; empty ones are dropped.

    Dots of decimal numbers, initials ("и. о.", without the space) and
    abbreviations end no sentence. An abbreviation counts only after a character
    other than а-я, so never at the start of the text.
    """
    x = normalize_text(F.lower(c))
    x = F.regexp_replace(x, r"(?<=[a-zа-я])\.(?=[a-zа-я]\.)|(?<=[a-zа-я]\.[a-zа-я])\.", "")
    x = F.regexp_replace(x, rf"(?<=[^а-я])({'|'.join(ABBREVIATIONS)})\.", "$1 ")
    pieces = F.transform(F.split(x, r"[.!?;\n]", -1), lambda s: F.trim(F.regexp_replace(s, "[^a-zа-я0-9]+", " ")))
    return F.filter(pieces, lambda s: s != "")


def word_tokens(c: Column, min_len: int = 1, stop_words: Sequence[str] | None = None,
                pattern: str = WORD_TOKEN) -> Column:
    """Lower-cased Unicode word tokens, optionally with a minimum length and stop words removed."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(pattern), 0)
    if min_len > 1:
        toks = F.filter(toks, lambda t: F.length(t) >= min_len)
    if stop_words:
        words = list(stop_words)
        toks = F.filter(toks, lambda t: ~t.isin(words))
    return toks


def adjacent_ngrams(tokens: Column, n: int) -> Column:
    """Adjacent n-grams of a token array joined by a space; empty when too short."""
    if n == 1:
        return tokens
    return F.when(
        F.size(tokens) >= n,
        F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                    lambda i: F.array_join(F.slice(tokens, i + 1, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def char_ngrams(text: Column, n: int) -> Column:
    """All substrings of ``n`` consecutive code points (overlapping); empty when shorter."""
    return F.when(
        F.length(text) >= n,
        F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n)),
    ).otherwise(F.array().cast("array<string>"))


def stopword_columns(c: Column, stop_words: Sequence[str] = STOP_WORDS, word: str = "есть") -> dict[str, Column]:
    """Tokens, stop-word tokens, their share and the count of one given word."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(ALNUM_TOKEN), 0)
    words = [w.lower() for w in stop_words]
    n_tokens = F.size(toks)
    n_stop = F.size(F.filter(toks, lambda t: t.isin(words)))
    return {
        "n_tokens": n_tokens.cast("int"),
        "n_stop": n_stop.cast("int"),
        "stop_share": F.try_divide(n_stop.cast("double"), n_tokens.cast("double")),
        "n_word": F.size(F.filter(toks, lambda t: t == word.lower())).cast("int"),
    }


def token_class_columns(c: Column) -> dict[str, Column]:
    """Latin and Cyrillic letter counts and token counts per script class (lower-cased text)."""
    low = F.lower(F.coalesce(c, F.lit("")))
    toks = F.regexp_extract_all(low, F.lit(r"[\p{L}\p{Nd}]+"), 0)

    def n_matching(pred) -> Column:
        return F.size(F.filter(toks, pred)).cast("int")

    def has(t, p):
        return t.rlike(p)

    return {
        "n_latin": _count(low, "[a-z]"),
        "n_cyrillic": _count(low, "[а-яё]"),
        "t_number": n_matching(lambda t: has(t, r"^\p{Nd}+$")),
        "t_cyrillic": n_matching(lambda t: has(t, "^[а-яё]+$")),
        "t_latin": n_matching(lambda t: has(t, "^[a-z]+$")),
        "t_mixed_script": n_matching(lambda t: has(t, r"^[a-zа-яё\p{Nd}]+$") & has(t, "[a-z]") & has(t, "[а-яё]")),
        "t_cyrillic_digits": n_matching(lambda t: has(t, r"^[а-яё\p{Nd}]+$") & has(t, "[а-яё]") & has(t, r"\p{Nd}")),
        "t_latin_digits": n_matching(lambda t: has(t, r"^[a-z\p{Nd}]+$") & has(t, "[a-z]") & has(t, r"\p{Nd}")),
    }


def _repair_token(t: Column) -> Column:
    n_lat = F.regexp_count(t, F.lit("[a-z]"))
    n_cyr = F.regexp_count(t, F.lit("[а-я]"))
    to_lat = F.translate(t, _CYR_PAIR, _LAT_PAIR)
    to_cyr = F.translate(t, _LAT_PAIR, _CYR_PAIR)
    has_lat_pair = t.rlike(f"[{_LAT_PAIR}]")
    has_cyr_pair = t.rlike(f"[{_CYR_PAIR}]")
    return (F.when((n_lat == 0) | (n_cyr == 0), t)
            .when(n_lat > n_cyr, to_lat)
            .when(n_cyr > n_lat, to_cyr)
            .when(has_lat_pair & ~has_cyr_pair, to_cyr)
            .when(has_cyr_pair & ~has_lat_pair, to_lat)
            .otherwise(t))


def repair_mixed_script_columns(c: Column) -> dict[str, Column]:
    """Map look-alike letters in mixed-script tokens to the token's majority script.

    Tokens are whitespace-separated and re-joined by one space. On a tie the
    token is converted only when just one script has look-alike letters in it.
    ``n_mixed`` counts tokens holding both lower-case Latin and Cyrillic letters.
    """
    toks = F.regexp_extract_all(c, F.lit(r"(?U)\S+"), 0)
    fixed = F.array_join(F.transform(toks, _repair_token), " ")
    mixed = F.size(F.filter(toks, lambda t: t.rlike("[a-z]") & t.rlike("[а-я]")))
    return {
        "description_fixed": F.when(c.isNotNull(), fixed),
        "n_mixed": F.when(c.isNotNull(), mixed).otherwise(0).cast("int"),
    }
