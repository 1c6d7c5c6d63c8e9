"""PII candidate extraction, and the regex, gazetteer and context labeling functions that vote on candidates.

A labeler votes 1 for PII, -1 for not PII, or 0 to abstain. Patterns use possessive quantifiers and match only from
the start of a character run, which avoids stack overflows and quadratic backtracking on long runs.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from areascope.llm.columns import let, regex_spans

CONTEXT_CHARS = 32
LABELERS = ("validity", "layout", "gazetteer", "placeholder", "cue", "counter_cue")

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Claire Daniel David Elena Elizabeth Emily Emma "
    "Francisco Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda Lucía Luis "
    "Lukas Manuel Maria María Marie Mary Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre "
    "Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
SURNAMES = (
    "Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Johnson Jones López Martin Martínez "
    "Meyer Miller Moreau Müller Petit Rodríguez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"
).split()
# Words that mark a capitalised phrase as a non-person entity, and placeholder values used in documentation.
_PLACEHOLDER_PATTERN = (
    r"(?i)\b(?:bank|city|company|gmbh|inc|licen[cs]e|ltd|public|university|version)\b"
    r"|^(?:no-?reply|root|test|user)@|^(?:0|127|255)\.|^\D*+(\d)(?:\D*+\1)++$"
)
# Context words indicating that the following number or name does not refer to a person.
_COUNTER_CUES = "build|commit|invoice|isbn|model|order|part|port|release|serial|sku|ticket|tracking|version"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,24}+"
# Honorifics, context words that precede a person's name, and surname particles.
_TITLES = "dear|dr|frau|herr|mme|mrs?|ms|señora?"
_NAME_CUES = f"{_TITLES}|author|name|patient|signed"
_PARTICLES = "da|de|del|der|di|du|la|van|von"
_MAX_NAME_PARTS = 4


@dataclass(frozen=True)
class NameGazetteer:
    """Case-insensitive gazetteer of person names. The lists are embedded as sets in the query plan."""

    given: Collection[str] = tuple(GIVEN_NAMES)
    family: Collection[str] = tuple(SURNAMES)

    def start(self, value: Column) -> Column:
        """Check whether the value starts with a known given name."""
        return F.lower(F.regexp_extract(value, r"^[^\x20-]++", 0)).isin(
            [name.lower() for name in self.given]
        )

    def occur_in(self, value: Column) -> Column:
        """Check whether the value starts with a known given name or ends with a known family name."""
        last_word = F.lower(F.substring_index(value, " ", -1))
        return self.start(value) | last_word.isin(
            [name.lower() for name in self.family]
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    rotated = F.split(
        F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1"), ""
    )
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type, defined by its candidate `pattern` and labeler configuration.

    `is_valid` is a validation rule that real values must pass. `layout` matches their usual format, `gazetteer`
    matches a known component of a value, and `cues` matches context words shortly before it. The expensive pattern
    is skipped for texts that do not match `trigger`, and matches shorter than `min_length` are discarded. `narrow`
    optionally trims a match before labeling.
    """

    name: str
    pattern: str
    cues: str
    trigger: str = "[0-9]"
    is_valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    gazetteer: str | Callable[[Column], Column] | None = None
    min_length: int = 1
    narrow: Callable[[Column], Column] | None = None


# Valid matches of these kinds are always reported.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contact|correo|courriel|e-?mail|from|kontakt|mailto|write",
        trigger="@",
        is_valid=lambda value: F.lit(True),
        layout=r"\.[A-Za-z]{2,}$",
        gazetteer=r"(?i)@(?:gmail|gmx|hotmail|icloud|orange|outlook|proton|yahoo)\.|\.(?:com|de|edu|es|fr|net|org|uk)$",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "addr|address|client|host|ip|login|server",
        is_valid=_is_valid_ip,
        layout=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "card|carte|credit|karte|kreditkarte|mastercard|tarjeta|visa",
        is_valid=_is_valid_card,
        layout=r"^[0-9]{4}(?:[\x20-][0-9]{4}){3}$",
        gazetteer="^(?:2[2-7]|35|4|5[1-5]|6011|62|65)",
        min_length=16,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "call|cell|fax|handy|mobile|móvil|phone|t[eé]l|telefon|teléfono|téléphone",
        is_valid=lambda value: F.length(_extract_digits(value)).between(8, 15),
        layout=r"^\+[0-9]{1,3}[\x20.-]",
        gazetteer=r"^\+(?:1|3[1-49]|4[1349]|5[245]|61|8[16]|91)",
    ),
)
# Matches of these kinds are reported only if the classifier predicts that they are PII.
LEARNED_KINDS = (
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+])(?<![0-9)][\x20.-])"
        r"(?:(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|0[1-9][0-9]{1,3}[\x20/-][0-9]{6,8})"
        r"(?![.-]?[0-9])",
        BASE_KINDS[3].cues,
        layout=r"^\([2-9]|^[2-9][0-9]{2}-[2-9]",
    ),
    PiiKind(
        "national_id",
        r"(?=[0-9])(?<![\w+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        "insurance|security|social|ssn|taxpayer",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[0-9]{1,3})?\b",
        "account|compte|cuenta|iban|konto",
        is_valid=_is_valid_iban,
        gazetteer="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT)",
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}(?:-[0-9]{2}){2})\b",
        "birth|birthday|born|dob|geboren|nacid[ao]|naissance|née?",
    ),
    PiiKind(
        "address",
        rf"(?=[0-9])\b[0-9]{{1,5}}(?:\x20{_NAME_PATTERN}){{1,3}}\x20(?:Ave|Avenue|Drive|Lane|Rd|Road|St|Street|Way)\b"
        r"|\p{Lu}\p{Ll}{2,24}(?:allee|gasse|platz|strasse|straße|weg)\x20[0-9]{1,4}\b",
        "address|adresse|deliver|lives?|resides?|ship|wohnt",
        gazetteer="(?:Avenue|Lane|Road|Street|strasse|straße)",
    ),
)


def label_candidates(
    text: Column, featurize: Callable[[Column, Column], Column], names: NameGazetteer
) -> Column:
    """Return an array of `featurize(span, votes)` for all candidates in a text, ordered by kind, then start offset."""

    def label_kind(kind: PiiKind) -> Column:
        spans = regex_spans(text, kind.name, kind.pattern, CONTEXT_CHARS)
        spans = F.filter(
            spans, lambda span: span["end"] - span["start"] >= kind.min_length
        )
        spans = F.transform(spans, kind.narrow) if kind.narrow else spans
        return F.when(
            text.rlike(kind.trigger),
            F.transform(
                spans, lambda span: featurize(span, _apply_labelers(kind, span))
            ),
        )

    return F.flatten(
        F.array_compact(
            F.array(
                *map(label_kind, (*BASE_KINDS, *LEARNED_KINDS, _build_name_kind(names)))
            )
        )
    )


def _build_name_kind(names: NameGazetteer) -> PiiKind:
    """Build the `PiiKind` for person names: two or more capitalised or all-uppercase words.

    Handles forms such as O'Connor, McCoy and Anne-Marie, with optional initials and particles between words.
    Because sentences also start with a capital, leading words beyond the last two are trimmed unless a context
    cue or a known given name supports them.
    """
    stem = rf"(?:\p{{Lu}}['’]|Ma?c(?=\p{{Lu}}))?+{_NAME_PATTERN}"
    separator = rf"\x20(?:\p{{Lu}}\.\x20|(?:{_PARTICLES})\x20){{0,2}}+"
    not_title = rf"(?!(?iu:{_TITLES})\x20)"
    case_variants = (
        rf"(?:{not_title}{part}{separator}){{1,{_MAX_NAME_PARTS - 1}}}{part}(?!\p{{L}}|\x20{part})"
        for part in (
            rf"{stem}(?:-{stem})?+",
            r"(?:\p{Lu}['’])?+\p{Lu}{2,25}+(?:-\p{Lu}{2,25}+)?+",
        )
    )

    def trim_leading_word(span: Column) -> Column:
        prefix = F.regexp_extract(span["value"], rf"^\S++{separator}(?=\S++\x20)", 0)
        is_name_start = names.start(span["value"]) | span["before"].rlike(
            _preceding_cue_pattern(_NAME_CUES, gap=0)
        )
        trimmed = span.withField("start", span["start"] + F.length(prefix))
        trimmed = trimmed.withField("before", F.concat(span["before"], prefix))
        trimmed = trimmed.withField(
            "value", F.substr(span["value"], F.length(prefix) + 1)
        )
        return F.when((prefix == "") | is_name_start, span).otherwise(trimmed)

    return PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}])(?:{'|'.join(case_variants)})",
        _NAME_CUES,
        trigger=r"\p{Lu}",
        gazetteer=names.occur_in,
        narrow=lambda span: reduce(
            let, [trim_leading_word] * (_MAX_NAME_PARTS - 2), span
        ),
    )


def _preceding_cue_pattern(cues: str, gap: int = 2) -> str:
    """Build a regex matching text that ends with one of `cues` followed by at most `gap` other words."""
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,{gap}}}\P{{L}}*+$"


def _apply_labelers(kind: PiiKind, span: Column) -> Column:
    """Return the array of votes for a span, in `LABELERS` order."""

    def vote_on_match(
        text: Column, matcher: str | Callable[[Column], Column] | None, vote: int
    ) -> Column:
        if matcher is None:
            return F.lit(0)
        return F.when(
            matcher(text) if callable(matcher) else text.rlike(matcher), vote
        ).otherwise(0)

    value = span["value"]
    left_context = span["before"]
    return F.array(
        F.when(kind.is_valid(value), 1).otherwise(-1) if kind.is_valid else F.lit(0),
        vote_on_match(value, kind.layout, 1),
        vote_on_match(value, kind.gazetteer, 1),
        vote_on_match(value, _PLACEHOLDER_PATTERN, -1),
        vote_on_match(left_context, _preceding_cue_pattern(kind.cues), 1),
        vote_on_match(left_context, _preceding_cue_pattern(_COUNTER_CUES), -1),
    )
