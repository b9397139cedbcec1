"""PII kind definitions: the candidate regex and labeling functions for each kind.

Patterns use possessive quantifiers and do not restart within a run of matching characters, so they
run in linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.llm.lexicon import GIVEN_NAMES, HONORIFICS


@dataclass(frozen=True)
class Labeler:
    """Regex labeling function: votes -1 if `against` matches, else 1 if `favour` matches, else 0 (abstain)."""

    favour: str | None = None
    against: str | None = None

    def vote(self, text: Column) -> Column:
        vote = (
            F.when(text.rlike(self.favour), 1).otherwise(0) if self.favour else F.lit(0)
        )
        return (
            F.when(text.rlike(self.against), -1).otherwise(vote)
            if self.against
            else vote
        )


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of `pattern` in texts that match the `sign`
    prefilter. `check` votes for candidates that pass validation and against the rest. The `shape` and
    `gazetteer` labelers also run on the candidate, while `context` runs on the preceding text.
    """

    name: str
    pattern: str
    sign: str | None = "[0-9]"
    check: Callable[[Column], Column] | None = None
    shape: Labeler = Labeler()
    gazetteer: Labeler = Labeler()
    context: Labeler = Labeler()


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, term: acc + term
    )
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _build_context_pattern(keywords: str) -> str:
    """Build a regex for any keyword that precedes the candidate on the same line, with at most two words in between."""
    separator = r"[^\p{L}0-9\n]"
    return rf"(?i){_OWN_START}(?:{'|'.join(keywords.split())})(?:{separator}++\p{{L}}++){{0,2}}{separator}*+\z"


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_OWN_START = r"(?<![\p{L}0-9])"
_OWN_END = r"(?![\p{L}0-9])"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
# Keywords indicating that the number that follows is a non-personal identifier.
_NON_PII_CONTEXT = _build_context_pattern(
    "order invoice tracking isbn serial sku ticket version build commit checksum hash sha1 sha256 md5"
)

_CARD = PiiKind(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    check=_is_valid_card_number,
    shape=Labeler(
        r"^\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$", r"^(?!(?:\D?\d){13,19}$)"
    ),
    # Issuer prefixes of the major card networks.
    gazetteer=Labeler(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65).{12}", r"^.{0,12}$"),
    context=Labeler(
        _build_context_pattern("card visa mastercard amex credit debit"),
        _NON_PII_CONTEXT,
    ),
)

# Base kinds come first in KINDS. Their candidates are PII if they pass `check`, regardless of the votes.
NUM_BASE_KINDS = 4
KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        check=lambda value: F.lit(True),
        shape=Labeler(r"\.[A-Za-z]{2,}$"),
        gazetteer=Labeler(
            r"(?i)@(?:gmail|yahoo|outlook|hotmail|icloud|gmx|mail)",
            r"(?i)^(?:info|support|no-?reply)@",
        ),
        context=Labeler(_build_context_pattern("email e-mail mail contact write")),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        shape=Labeler(against=r"\d{4}|^\d\.\d\.\d\."),
        gazetteer=Labeler(against=r"^(?:0|10|127|192\.168|255)\."),
        context=Labeler(
            _build_context_pattern("ip host client login"), _NON_PII_CONTEXT
        ),
    ),
    _CARD,
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: F.length(_extract_digits(value)).between(10, 15),
        shape=Labeler(r"^(?:\D*+\d){10,15}$", r"^(?!(?:\D*+\d){8,15}$)"),
        # Calling codes of some large countries.
        gazetteer=Labeler(
            r"^\+(?:1|7|33|34|39|44|49|51|52|55|61|81|86|91)[ (.-].{8}", r"^\+0"
        ),
        context=Labeler(
            _build_context_pattern("phone tel telephone mobile cell fax call"),
            _NON_PII_CONTEXT,
        ),
    ),
    PiiKind(
        "phone",
        rf"(?=[(0-9])(?<![\p{{L}}0-9+-])(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_OWN_END}",
        shape=Labeler(r"[)-].*-"),
        context=Labeler(
            _build_context_pattern("phone tel telephone mobile cell fax call"),
            _NON_PII_CONTEXT,
        ),
    ),
    # A stricter card pattern, since the first one also consumes a following number separated by one space.
    replace(
        _CARD,
        pattern=rf"(?=\d){_OWN_START}\d{{4}}(-?)\d{{4}}\1\d{{4}}\1\d{{3,4}}{_OWN_END}",
    ),
    PiiKind(
        "national_id",
        rf"(?=[0-9])(?<![\p{{L}}0-9-])[0-9]{{3}}[ -][0-9]{{2}}[ -][0-9]{{4}}{_OWN_END}",
        shape=Labeler("-.*-"),
        # Social security numbers that are never issued.
        gazetteer=Labeler(against=r"^(?:000|666|9)|^.{4}00|0000$"),
        context=Labeler(
            _build_context_pattern("ssn security taxpayer"), _NON_PII_CONTEXT
        ),
    ),
    PiiKind(
        "iban",
        rf"(?=[A-Z]){_OWN_START}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_OWN_END}",
        shape=Labeler(r"^(?:\D*+\d){12}", r"^(?!(?:\D*+\d){10})"),
        gazetteer=Labeler("^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)"),
        context=Labeler(
            _build_context_pattern("iban account bank transfer"), _NON_PII_CONTEXT
        ),
    ),
    PiiKind(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]++",
        shape=Labeler(
            r"^(?=.*[a-z])(?=.*[A-Z])(?:\D++\d++){3}",
            r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-|^[a-z]++-[a-z]++-",
        ),
        # API key prefixes of some well-known services.
        gazetteer=Labeler("^(?:AKIA|AIza|gh[pos]_|sk[_-]|xox[abp]-)"),
        context=Labeler(
            _build_context_pattern("token key apikey secret password passwd bearer"),
            _NON_PII_CONTEXT,
        ),
    ),
    PiiKind(
        "birth_date",
        rf"(?=[0-9]){_OWN_START}(?:\d{{4}}-\d{{2}}-\d{{2}}|\d{{1,2}}[./]\d{{1,2}}[./]\d{{4}}){_OWN_END}",
        context=Labeler(
            _build_context_pattern("born birth birthday dob"),
            _build_context_pattern("published updated posted released"),
        ),
    ),
    PiiKind(
        "address",
        rf"(?=[0-9])(?<!\S)[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}",
        gazetteer=Labeler(
            r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way)\b"
        ),
        context=Labeler(_build_context_pattern("address lives live living resides")),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}0-9].)\p{{Ll}}++(?= \p{{Lu}})(?<!Dear|{'|'.join(HONORIFICS)})"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}{_OWN_END}",
        sign=None,
        shape=Labeler(r" \p{Lu}\. ", r"(?:^| )(\S++) \1(?: |$)"),
        gazetteer=Labeler(
            rf"(?:^| )(?:{'|'.join(GIVEN_NAMES)}) ",
            r"\b(?:Licen[cs]e|Public|Commons|Foundation|University|Company|Inc|Ltd|Street|Avenue|Road|City)\b",
        ),
        context=Labeler(
            rf"(?:\b(?:{'|'.join(HONORIFICS)})\.?|(?i:\b(?:dear|name is|name:|signed|regards,)))\s\z"
        ),
    ),
)
