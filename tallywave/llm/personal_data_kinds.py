"""PII kind definitions: the candidate patterns and labeling rules for each kind.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching time linear and stack depth
constant on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, written as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|Fatima|"
    "Francisco|Hans|Isabel|Ivan|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Karen|Klaus|"
    "Laura|Linda|Luis|Manuel|Maria|María|Marie|Mary|Matthew|Michael|Michel|Mohammed|Monika|Olga|Patricia|Paul|"
    "Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang|Yuki"
)
STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Terrace|Way"
KEY_PREFIXES = (
    "AIza|AKIA|ASIA|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|sk-|[rs]k_live_|xox[abprs]-"
)
IMPERSONAL_WORDS = (
    "airport|bank|changeme|church|college|company|county|dummy|foundation|hospital|hotel|inc|institute|library|"
    "licen[cs]e|ltd|museum|placeholder|prize|redacted|school|university|your"
)
# Context words indicating that the following number or code is not PII.
DISTRACTORS = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|part|release|serial|sha[0-9]*|sku|version"
TITLES = "Dear|Dr|Frau|Herr|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"

NEVER_MATCH_PATTERN = "(?!)"

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_NATIONAL_PHONE_PATTERN = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PiiKind:
    """Rules for one PII kind. Candidates are the leftmost non-overlapping matches of `pattern` that pass `admits`.

    Candidates that pass `certain` are reported regardless of labeler votes. `strict` and `gazetteer` are matched
    against the candidate, and `cues` against the end of its left context. `checksum` casts a positive or negative vote.
    """

    name: str
    pattern: str
    cues: str
    strict: str = NEVER_MATCH_PATTERN
    gazetteer: str = NEVER_MATCH_PATTERN
    certain: Callable[[Column], Column] = F.isnull
    admits: Callable[[Column], Column] = F.isnotnull
    checksum: Callable[[Column], Column] | None = None
    in_plain_prose: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_card_number(value: Column, fewest_digits: int = 16) -> Column:
    """Check that the value has between `fewest_digits` and 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), compute_luhn_term
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(fewest_digits, 19) & (
        total % 10 == 0
    )


def _contains_card_number(value: Column) -> Column:
    """Check for a card number, including 15-digit Amex numbers and card numbers adjacent to other numbers."""
    has_embedded_card = F.exists(
        F.regexp_extract_all(value, F.lit(r"\b[0-9]{16}\b"), 0),
        lambda group: _is_card_number(group),
    )
    return (
        _is_card_number(value)
        | (value.rlike("^3[47]") & _is_card_number(value, 15))
        | has_embedded_card
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|e-?mail|from|mailto|write to",
        strict=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        gazetteer=r"(?i)\.(com|de|edu|es|fr|gov|io|net|org|uk)$",
        certain=F.isnotnull,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="address|client|host|ip|server",
        strict=r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$",
        certain=F.isnotnull,
        admits=lambda value: value.rlike(
            rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$"
        ),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card|carte|karte|mastercard|tarjeta|visa",
        strict=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        gazetteer="^(2[2-7]|35|4|5[1-5]|6011|62|65)",
        certain=_is_card_number,
        admits=_contains_card_number,
        checksum=_contains_card_number,
    ),
    PiiKind(
        "phone",
        rf"\+[0-9][ ().0-9-]+[0-9]|(?<![\w.-]){_NATIONAL_PHONE_PATTERN}(?![\w-])",
        cues="call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        strict=r"^\+[1-9]|^\(|^[0-9]{3}([.-])[0-9]{3}\1",
        gazetteer=r"^\+(1|3[1349]|4[1349]|5[25]|61|8[16]|91)",
        certain=lambda value: value.startswith("+") & _has_phone_length(value),
        admits=lambda value: _has_phone_length(value)
        | value.rlike(rf"^\+[0-9]{{1,3}} {_NATIONAL_PHONE_PATTERN} "),
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="social security|ssn|taxpayer",
        checksum=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account|compte|cuenta|iban|konto",
        checksum=_passes_mod_97,
    ),
    PiiKind(
        "secret",
        r"""(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})[\w-]{20,}+|(?<=[=:] ?["']?)[\w+][^\s"',;&]{5,}+""",
        cues="api[ _-]?key|(access|private|secret)[ _-]?key|bearer|pass(word|wd|wort)|pwd|secret|token",
        strict=r"^(?=.*[a-z])(?=.*[A-Z])(?=(?:[^0-9]*+[0-9]++){3})[\w-]{20,}+$",
        gazetteer=f"^({KEY_PREFIXES}).{{16}}",
    ),
    PiiKind(
        "birthdate",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="birth|birthday|born|dob|geboren|nacid[ao]|née?",
    ),
    PiiKind(
        "address",
        rf"\b[0-9]{{1,5}} (?:{_CAPITALISED_WORD_PATTERN} ){{1,3}}(?:{STREET_TYPES})\b",
        cues="address|deliver|lives?|resides?|ship",
        gazetteer=f" ({STREET_TYPES})$",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{TITLES}|Call|Contact|Hello|The) ){_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        cues=f"{TITLES}|author|name|patient|signed",
        gazetteer=f"^({GIVEN_NAMES}) ",
        in_plain_prose=True,
    ),
)
