"""Regex patterns that generate candidate spans, and the labeling functions that vote on each candidate.

A labeling function (labeler) is a SQL condition: true votes for PII, false votes against, and null abstains. It can
reference the span's `value`, its `digits`, and the context `before` and `after` it.

The patterns use possessive quantifiers and only start at positions where a match can begin. They match the same spans as
their backtracking equivalents, but in linear time and without recursion, even on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from headrace.functions.columns import sql_text
from headrace.llm.pii import gazetteers as known

# This order breaks ties when sorting spans with the same start offset.
PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "secret",
    "name",
    "address",
    "birth_date",
)

# Assumed accuracy of each labeling function before fitting on any data.
PRIOR_ACCURACY = {
    "format": 0.9,
    "placeholder": 0.95,
    "gazetteer": 0.8,
    "cue": 0.95,
    "embedded": 0.9,
}

# Additional span features for the classifier that no labeling function votes on.
SHAPE_FEATURES = {
    "is_long": "length(value) > 16",
    "is_grouped": "value RLIKE '[ .-]'",
    "has_mixed_case": "value != lower(value) AND value != upper(value)",
    "follows_label": r"before RLIKE '[:=]\\W*\\z'",
}


@dataclass(frozen=True)
class CandidatePattern:
    """A regex whose leftmost, non-overlapping matches are candidate spans for one PII type.

    `needs` is a SQL prefilter: texts that fail it cannot match and are skipped. If `is_base` is set, a match that passes
    the `format` check is treated as PII regardless of the other labeling functions' votes.
    """

    kind: str
    pattern: str
    needs: str
    format: str
    gazetteer: str
    cues: str
    is_base: bool = False

    def labelers(self) -> dict[str, str]:
        has_pii_cue = _preceded_by_cue_sql(self.cues.split())
        has_non_pii_cue = _preceded_by_cue_sql(known.NON_PII_CUES)
        is_embedded = (
            _rlike_sql("before", r"[\p{L}\p{N}/_]\z")
            + " OR "
            + _rlike_sql("after", r"^[\p{L}\p{N}/_]")
        )
        return {
            "format": self.format,
            "placeholder": _negative_vote_sql(
                _rlike_sql("value", r"^\W*+(\w)(?:\W|\1)*+$")
            ),
            "gazetteer": self.gazetteer,
            "cue": f"CASE WHEN {has_pii_cue} THEN true WHEN {has_non_pii_cue} THEN false END",
            "embedded": _negative_vote_sql(is_embedded),
        }


def _rlike_sql(column: str, pattern: str) -> str:
    return f"{column} RLIKE {sql_text(pattern)}"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _preceded_by_cue_sql(cues: Iterable[str]) -> str:
    """Build a SQL condition that checks for a cue before the span, with at most two words of the same sentence between."""
    return _rlike_sql(
        "before",
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?:[ _]\p{{L}}++){{0,2}}[^\p{{L}}\p{{N}}]*+\z",
    )


def _positive_vote_sql(condition: str) -> str:
    return f"CASE WHEN {condition} THEN true END"


def _negative_vote_sql(condition: str) -> str:
    return f"CASE WHEN {condition} THEN false END"


_ABSTAIN = "CAST(NULL AS BOOLEAN)"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"

_PASSES_LUHN = """CASE WHEN length(digits) BETWEEN 14 AND 19 THEN aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0 ELSE false END"""

_PASSES_MOD_97 = """aggregate(
    transform(split(replace(substr(value, 5) || left(value, 4), ' '), ''), sign -> int(conv(sign, 36, 10))),
    0, (rest, term) -> (rest * if(term > 9, 100, 10) + term) % 97) = 1"""

_IPV4_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_OBFUSCATED_AT = r"(?: ?[\[(](?i:at)[\])] ?| AT )"
_OBFUSCATED_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_KNOWN_TLD_VOTE = _positive_vote_sql(
    _rlike_sql("value", rf"(?i)\b{_regex_alternation(known.TOP_LEVEL_DOMAINS)}$")
)

_FIRST_NAME = rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_regex_alternation(known.NAME_CUES)})"
_HAS_NON_PERSON_WORD = _rlike_sql(
    "value", rf"\b{_regex_alternation(known.NON_PERSON_WORDS)}\b"
)
_HAS_KNOWN_NAME = _rlike_sql(
    "value",
    f"^{_regex_alternation(known.GIVEN_NAMES)} | {_regex_alternation(known.FAMILY_NAMES)}$",
)

_EMAIL_CUES = "email mail mailto contact write courriel correo"
_IP_CUES = "ip ipv4 ipv6 host client address login"
_PHONE_CUES = "phone tel telephone mobile cell fax call telefon téléphone teléfono"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        format="true",
        gazetteer=_KNOWN_TLD_VOTE,
        cues=_EMAIL_CUES,
        is_base=True,
    ),
    CandidatePattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="has_digit",
        format=_rlike_sql("value", rf"^(?>{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}$"),
        gazetteer=_ABSTAIN,
        cues=_IP_CUES,
        is_base=True,
    ),
    CandidatePattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="has_digit",
        format=_PASSES_LUHN,
        gazetteer=_rlike_sql(
            "digits", rf"^(?=.{{14,19}}$){_regex_alternation(known.CARD_PREFIXES)}"
        ),
        cues="card visa mastercard amex kreditkarte carte tarjeta",
        is_base=True,
    ),
    CandidatePattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="contains(text, '+')",
        format="length(digits) BETWEEN 10 AND 15",
        gazetteer=_rlike_sql(
            "digits", rf"^(?=.{{8,15}}$){_regex_alternation(known.CALLING_CODES)}"
        ),
        cues=_PHONE_CUES,
        is_base=True,
    ),
    CandidatePattern(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        needs="contains(text, ']') OR contains(text, ')') OR contains(text, ' AT ')",
        format=_positive_vote_sql(_rlike_sql("value", r"[\[(]")),
        gazetteer=_KNOWN_TLD_VOTE,
        cues=_EMAIL_CUES,
    ),
    CandidatePattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        needs="has_digit AND contains(text, ':')",
        format="regexp_count(value, '::') = 1 OR regexp_count(value, ':') = 7 AND NOT contains(value, '::')",
        gazetteer=_positive_vote_sql(_rlike_sql("value", r"^[23]\p{XDigit}{3}:")),
        cues=_IP_CUES,
    ),
    CandidatePattern(
        "phone",
        r"(?=[0-9(])(?<![0-9+]|[0-9][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
        needs="has_digit",
        format=_positive_vote_sql(
            _rlike_sql(
                "value", r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$"
            )
        ),
        gazetteer=_ABSTAIN,
        cues=_PHONE_CUES,
    ),
    CandidatePattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?",
        needs="has_digit",
        format=_PASSES_MOD_97,
        gazetteer=_rlike_sql("value", f"^{_regex_alternation(known.IBAN_COUNTRIES)}"),
        cues="iban account konto compte cuenta",
    ),
    CandidatePattern(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs="has_digit AND contains(text, '-')",
        format=_rlike_sql("value", "^(?!000|666|9)...-(?!00)..-(?!0000)"),
        gazetteer=_ABSTAIN,
        cues="ssn security taxpayer",
    ),
    CandidatePattern(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++(?![.\w-]{0,64}+@)",
        needs="has_digit",
        format=_negative_vote_sql("regexp_count(value, '[0-9]++|[A-Z]') < 4"),
        gazetteer=_positive_vote_sql(
            _rlike_sql("value", f"^{_regex_alternation(known.KEY_PREFIXES)}")
        ),
        cues="token key apikey secret password passwd bearer credential passwort contraseña",
    ),
    CandidatePattern(
        "name",
        rf"{_FIRST_NAME}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD})++",
        needs="true",
        format=_negative_vote_sql("regexp_count(value, ' ') > 3"),
        gazetteer=f"CASE WHEN {_HAS_NON_PERSON_WORD} THEN false WHEN {_HAS_KNOWN_NAME} THEN true END",
        cues=" ".join(known.NAME_CUES),
    ),
    CandidatePattern(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}+ (?:{_CAPITALISED_WORD} ){{1,3}}{_regex_alternation(known.STREET_TYPES)}\b",
        needs="has_digit",
        format=_ABSTAIN,
        gazetteer="true",
        cues="address lives live living resides ship deliver",
    ),
    CandidatePattern(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        needs="has_digit",
        format=_negative_vote_sql("NOT value RLIKE '(19|20)[0-9]{2}'"),
        gazetteer=_ABSTAIN,
        cues="born birth birthday dob geboren née naissance nacido nacida nacimiento",
    ),
)
