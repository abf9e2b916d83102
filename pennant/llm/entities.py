"""PII entity kinds, with column expressions to detect and normalise mentions and to generate and format surrogates."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from pennant.llm.names import SURNAME_SUFFIXES, GIVEN_NAMES, TITLES

Alphabets = list[tuple[str, str]]

# Pairs of (character class, replacement characters). The first matching class is used.
_DIGIT_ALPHABETS = [("[0-9]", "0123456789")]
_HEX_ALPHABETS = [*_DIGIT_ALPHABETS, ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF")]
_HEX_ALPHABETS += [("[g-z]", "ghijklmnopqrstuvwxyz"), ("[G-Z]", "GHIJKLMNOPQRSTUVWXYZ")]
_PRONOUNCEABLE_ALPHABETS = [
    *_DIGIT_ALPHABETS,
    ("[aeiouà-æè-ïò-öù-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    ("[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    (r"\p{IsGreek}", "βγδζκλμνπρτφ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלמנסקרש"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलवस"),
    (r"\p{IsHiragana}", "かきくけこさしすせそたなまやら"),
    (r"\p{IsKatakana}", "カキクケコサシスセソタナマヤラ"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsHan}", "山川田林文明安平海天石金光云"),
    (r"\p{L}", "bdfgklmnprstvz"),
]

_START = r"(?<![A-Za-z0-9])"
_END = r"(?![A-Za-z0-9])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CALLING_CODE = r"\d(?:\d(?!\d{8}$))?"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)

# Documented access key prefixes of widely used services.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsru]_|glpat-|sk-|[sr]k_live_|xox[abprs]-"
_SECRET_NAME_LOOKBEHIND = (
    r"""(?<=["'=:]|[=:] )(?<=(?i:token|secret|key|password|passwd)["']? ?[:=] ?["']?)"""
)


def _identity(value: Column, *_: Column) -> Column:
    return value


@dataclass(frozen=True)
class EntityKind:
    """Detection and pseudonymisation rules for one kind of PII.

    Attributes:
        shape: Regex that matches a whole mention.
        invent: Generates a format-preserving surrogate from a canonical value, a seed and an extra character count.
        canonical: Normalises a mention to the value shared by all mentions of the same entity.
        write: Takes a surrogate and a mention, and formats the surrogate to match the mention.
        search: Regex used to find mentions in a text. Defaults to `shape`.
    """

    name: str
    shape: str
    invent: Callable[[Column, Column, int], Column]
    canonical: Callable[[Column], Column] = _identity
    write: Callable[[Column, Column], Column] = _identity
    search: str | None = None


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _scramble(
    alphabets: Alphabets, head: str, tail: str, value: Column, seed: Column, extra: int
) -> Column:
    """Resample each character from its class, preserving the prefix and suffix matched by `head` and `tail`."""
    prefix, body, suffix = (
        regexp_extract(value, f"^({head}|)(.+?)({tail}|)$", group)
        for group in (1, 2, 3)
    )

    def sample_char(char: Column, index: Column) -> Column:
        choices = coalesce(
            *(when(char.rlike(pattern), alphabet) for pattern, alphabet in alphabets),
            char,
        )
        return substr(
            choices,
            pmod(xxhash64(seed, index), length(choices)).cast("int") + 1,
            lit(1),
        )

    return concat(
        prefix,
        _map_characters(concat(body, repeat(right(body, lit(1)), extra)), sample_char),
        suffix,
    )


def _generate_card_number(value: Column, seed: Column, extra: int) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    body = _scramble(
        _DIGIT_ALPHABETS, r"\d", "", left(value, length(value) - 1), seed, extra
    )
    digits = split(reverse(body), "").cast("array<int>")
    weighted = transform(digits, lambda digit, index: digit * (2 - index % 2))
    checksum = aggregate(
        weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
    )
    return concat(body, pmod(-checksum, lit(10)).cast("string"))


def _generate_iban(value: Column, seed: Column, extra: int) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = left(value, lit(2))
    account = _scramble(_HEX_ALPHABETS, "", "", substr(value, lit(5)), seed, extra)
    digits = _map_characters(
        concat(account, country, lit("00")), lambda char, _: conv(char, 36, 10)
    )
    remainder = aggregate(
        split(digits, ""),
        lit(0),
        lambda acc, digit: (acc * 10 + digit.cast("int")) % 97,
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_ipv4(value: Column, seed: Column, extra: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless `extra` asks for a larger range."""

    def sample_octet(octet: Column, index: Column) -> Column:
        num_digits = lit(0) if extra else length(octet)
        range_start = lit([0, 0, 10, 100])[num_digits]
        range_size = lit([256, 10, 90, 156])[num_digits]
        return (range_start + pmod(xxhash64(seed, index), range_size)).cast("string")

    return array_join(transform(split(value, r"\."), sample_octet), ".")


def _extract_alphanumerics(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _normalize_phone(mention: Column) -> Column:
    """Strip separators and the optional leading 1 of a North American number."""
    return regexp_replace(_extract_alphanumerics(mention), r"^1(?=\d{10}$)", "")


def _restore_separators(surrogate: Column, mention: Column) -> Column:
    """Replace the mention's letters and digits with the surrogate's, right-aligned, keeping its separators."""

    def replace_char(char: Column, index: Column) -> Column:
        remaining = length(_extract_alphanumerics(substr(mention, index + 1)))
        should_replace = char.rlike("[0-9A-Z]") & (remaining <= length(surrogate))
        return when(should_replace, substr(surrogate, -remaining, lit(1))).otherwise(
            char
        )

    overflow = left(
        surrogate, length(surrogate) - length(_extract_alphanumerics(mention))
    )
    return concat(overflow, _map_characters(mention, replace_char))


def _restore_case(surrogate: Column, mention: Column) -> Column:
    def match_case(char: Column, index: Column) -> Column:
        is_upper = substr(mention, index + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_upper, upper(char)).otherwise(char)

    return _map_characters(surrogate, match_case)


def _replace_suffix(name: Column, suffix_pairs: list[tuple[str, str]]) -> Column:
    candidates = (
        when(name.rlike(f".{old}$"), regexp_replace(name, f"{old}$", new))
        for old, new in suffix_pairs
    )
    return coalesce(*candidates, name)


def _to_masculine(mention: Column) -> Column:
    return _replace_suffix(
        lower(mention),
        [(feminine, masculine) for masculine, feminine in SURNAME_SUFFIXES],
    )


def _restore_gender(surrogate: Column, mention: Column) -> Column:
    is_feminine = _to_masculine(mention) != lower(mention)
    return _restore_case(
        when(is_feminine, _replace_suffix(surrogate, SURNAME_SUFFIXES)).otherwise(
            surrogate
        ),
        mention,
    )


GIVEN_NAME = EntityKind("given_name", _GIVEN_NAME_PATTERN, _identity, search="")

# Order matters: a mention is classified as the first kind whose `shape` it matches.
ENTITY_KINDS = [
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        partial(_scramble, _PRONOUNCEABLE_ALPHABETS, "", r"\.\p{L}+"),
        lower,
        _restore_case,
    ),
    EntityKind(
        "ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _generate_ipv4
    ),
    EntityKind(
        "ipv6",
        rf"(?=[0-9A-Fa-f]{{4}}:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
        partial(_scramble, _HEX_ALPHABETS, "", ""),
        lower,
        _restore_case,
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){1,2}(?: ?\d{4}){2,5}(?: ?\d{1,3})?",
        _generate_iban,
        _extract_alphanumerics,
        _restore_separators,
    ),
    EntityKind(
        "card",
        r"[2-6]\d{12,18}|\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _generate_card_number,
        _extract_alphanumerics,
        _restore_separators,
    ),
    EntityKind(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        partial(_scramble, _DIGIT_ALPHABETS, "", ""),
        _extract_alphanumerics,
        _restore_separators,
    ),
    EntityKind(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}(?!\.\d)",
        partial(_scramble, _DIGIT_ALPHABETS, _CALLING_CODE, ""),
        _normalize_phone,
        _restore_separators,
    ),
    GIVEN_NAME,
    EntityKind(
        "family_name",
        _CAPITALISED_WORD,
        partial(
            _scramble,
            _PRONOUNCEABLE_ALPHABETS,
            "",
            "|".join(masculine for masculine, _ in SURNAME_SUFFIXES),
        ),
        _to_masculine,
        _restore_gender,
        search="",
    ),
    EntityKind(
        "secret",
        ".+",
        partial(_scramble, _HEX_ALPHABETS, _KEY_PREFIXES, ""),
        search=rf"(?:{_KEY_PREFIXES})[\w-]{{16,}}+|{_SECRET_NAME_LOOKBEHIND}(?=[A-Za-z_/+-]*+\d)[\w/+-]{{8,}}+",
    ),
]


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every PII mention in `text`.

    A capitalised word is treated as a name if it follows a title or a known given name anywhere in the text.
    All its other occurrences in that text are then matched too.
    """
    title_pattern = rf"(?:{'|'.join(TITLES)})\.? "
    name_prefix = rf"(?<!\p{{L}})(?=[\p{{Lu}}г]\S{{1,12}}+ \p{{Lu}})(?:{title_pattern}(?:(?:{_GIVEN_NAME_PATTERN}) )?|(?:{_GIVEN_NAME_PATTERN}) )"
    full_names = regexp_extract_all(
        text, lit(rf"{name_prefix}{_CAPITALISED_WORD}(?!\p{{L}})"), 0
    )
    names = flatten(
        transform(
            full_names,
            lambda name: split(regexp_replace(name, f"^{title_pattern}", ""), " "),
        )
    )
    names_pattern = array_join(array_distinct(names), "|")
    static_pattern = "|".join(
        filter(
            None,
            (
                kind.shape if kind.search is None else kind.search
                for kind in ENTITY_KINDS
            ),
        )
    )
    whole_word_pattern = regexp_replace(
        names_pattern, ".+", r"|(?<!\\p{L})(?:$0)(?!\\p{L})"
    )
    return concat(
        lit(f"{_START}(?:{static_pattern}"), whole_word_pattern, lit(f"){_END}")
    )


def classify_mention(mention: Column) -> Column:
    """Return the name of the first entity kind that matches the mention."""
    return coalesce(
        *(
            when(mention.rlike(f"^(?:{kind.shape})$"), kind.name)
            for kind in ENTITY_KINDS
        )
    )


def dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    """Select, for each row, the expression built for the entity kind in its `kind` column."""
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in ENTITY_KINDS)
    )
