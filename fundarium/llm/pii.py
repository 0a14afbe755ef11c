"""Finding and masking personal data and secrets, in built-in expressions only.

For each kind, a regular expression proposes spans, a checksum or range test confirms them, and words
nearby raise or lower their score. Matches are leftmost and do not overlap within a kind, and one that
fails its test is not tried again in part. All patterns take linear time and a flat stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.functions.binding import let
from fundarium.llm.expressions import running_totals, with_slicer

# How many characters before and after a span are its context, and what a word there adds to or takes from its score.
_BEFORE, _AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, 0.2

_MATCHES_TYPE = (
    "array<struct<start: long, order: int, end: long, kind: string, score: double>>"
)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _accept_any(match: Column) -> Column:
    return match.isNotNull()


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ipv6_address(match: Column) -> Column:
    """Eight groups, or fewer around one ``::``. Without a digit or a long group it is a scoped name or a slice."""
    groups, gaps = (
        F.regexp_count(match, F.lit(pattern))
        for pattern in (r"[^:.]+\.[0-9]+|[^:.]+", "::")
    )
    well_formed = ((gaps == 0) & (groups == 8)) | ((gaps == 1) & (groups < 8))
    return well_formed & match.rlike("[0-9]") & match.rlike("[^:.]{3}")


def _is_not_placeholder(match: Column) -> Column:
    return ~match.rlike(
        r"(?i)^(?:[$<{%\[]|[x*.]+$|your|changeme|example|[a-z_.]+[(\[])"
    )


def _looks_random(match: Column) -> Column:
    return (
        F.regexp_count(match, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]{2}")) >= 3
    )


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & _passes_luhn(digits),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _passes_mod_97(match: Column) -> Column:
    """The test of ISO 13616: with its first four characters last and letters as 10 to 35, the number leaves 1."""
    rotated = F.regexp_replace(F.translate(match, " -", ""), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    rest = F.aggregate(
        values,
        F.lit(0),
        lambda rest, value: (rest * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return F.length(rotated).between(15, 34) & (rest == 1)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """One ``kind`` of personal data. A match of ``pattern`` that ``confirms`` starts with ``score``.

    ``supporting`` and ``doubting`` are context words, separated by ``|``. Texts without a match of
    ``hint`` are not searched at all.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = "order|invoice|serial|isbn|tracking|version"
    hint: str = "[0-9]"


# A card number after its first digit, whole or in groups of four; and a further digit of a phone number.
_CARD_TAIL = "(?:[0-9]{12,18}+|[0-9]{3}(?:[ -][0-9]{4}){3})"
_PHONE_DIGIT = "(?:[ ().-]{0,3}+[0-9])"

# The countries of the IBAN registry by the length of their numbers.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_REGISTERED_IBAN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_OTHER_IBAN = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"

_HEX = "[0-9A-Fa-f]"

# What stands before an assigned secret, and a character of its value.
_SECRET_NAME_PATTERN = r"(?i:token|secret|pass(?:word|wort|wd|phrase)|pwd|credentials?|(?:api|access|private) ?key|[_-]key)"
_NAME_END = r"""["']? {0,8}"""
_ASSIGNMENT = r"""[:=][=>]? {0,3}["']?"""
_SECRET_VALUE_CHAR = r"""[^\s"']"""
# The published forms of the keys of AWS, GitHub, GitLab, Google, Slack, Stripe and others, and of JSON web tokens.
_API_KEY_PATTERNS = (
    "(?:AKIA|ASIA)[A-Z0-9]{16}",
    r"(?:gh[pousr]_|github_pat_|glpat-|AIza|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_)[\w-]{20,}+",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
    r"(?<=Bearer )[\w.~+/-]{20,}+=*+",
)
# Every key is a long run with more than small letters in it. Looking for that skips most of a text at once.
_LONG_TOKEN_PATTERN = r"[A-Z0-9_-][\w.~+/-]*+(?<=[\w.~+/-]{20})"

_SECRET_CONTEXT_WORDS = "token|secret|key|password|credentials?|authorization|bearer"
_NON_SECRET_CONTEXT_WORDS = (
    "example|placeholder|commit|checksum|digest|hash|md5|sha1|sha256"
)
_CARD_CONTEXT_WORDS = (
    "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"

# The "adjacent" kinds are numbers that run into another, such as an expiry date, and so fail as plain ones.
# The last three kinds need a supporting word, and the others count whatever their context.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _accept_any,
        0.9,
        supporting="e-?mail|mail|contact|kontakt|courriel|correo",
        doubting="example|placeholder",
        hint="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        0.7,
        supporting="ip|ipv4|host|server|address|adresse|dirección",
        doubting="version|release|build|section|chapter",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        0.8,
        supporting=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.7,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjacent_card",
        f"[0-9](?<![0-9].)(?:(?<=[0-9][ -].){_CARD_TAIL}(?![0-9])|{_CARD_TAIL}(?=[ -][0-9]))",
        _is_card_number,
        0.7,
        supporting=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjacent_phone",
        rf"\+[0-9](?={_PHONE_DIGIT}{{15}}){_PHONE_DIGIT}{{9,14}}?(?=[.)]? )",
        _is_phone_number,
        0.7,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=..[0-9]{{2}})(?<!\w)(?:(?i:{_REGISTERED_IBAN})|{_OTHER_IBAN})\b",
        _passes_mod_97,
        0.9,
        supporting="iban|account|bank|konto|compte|cuenta",
        hint="[0-9](?<=[A-Za-z]{2}.)[0-9]",
    ),
    Recognizer(
        "ipv6",
        rf"(?<!\w)(?={_HEX}{{0,4}}:{_HEX}{{0,4}}:){_HEX}{{0,4}}+(?:::?{_HEX}{{1,4}}+){{0,7}}+"
        r"(?:::|(?:\.[0-9]{1,3}){3})?+(?!:?\w)",
        _is_ipv6_address,
        0.7,
        supporting="ip|ipv6|host|server|address|adresse|dirección",
        hint=f":{_HEX}{{0,4}}:",
    ),
    Recognizer(
        "secret",
        # A value that is not in quotes must have a digit or be long, or it may be the next word of a sentence.
        rf"""(?<={_ASSIGNMENT})(?<={_SECRET_NAME_PATTERN}{_NAME_END}{_ASSIGNMENT})(?![=>])"""
        rf"""(?:(?<=["']){_SECRET_VALUE_CHAR}{{6,}}+(?=["'])|(?={_SECRET_VALUE_CHAR}{{0,19}}[0-9]|{_SECRET_VALUE_CHAR}{{20}}){_SECRET_VALUE_CHAR}{{6,}}+)""",
        _is_not_placeholder,
        0.7,
        supporting=_SECRET_CONTEXT_WORDS,
        doubting=_NON_SECRET_CONTEXT_WORDS,
        hint=f"[:=](?<={_SECRET_NAME_PATTERN}{_NAME_END}.)",
    ),
    Recognizer(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?:[^-]++|-(?!----))*+(?:-----END [A-Z ]{0,40}-----)?",
        _accept_any,
        0.9,
        supporting=_SECRET_CONTEXT_WORDS,
        hint="-----BEGIN ",
    ),
    Recognizer(
        "api_key",
        rf"(?<![\w-])(?:{'|'.join(_API_KEY_PATTERNS)})",
        _accept_any,
        0.8,
        supporting=_SECRET_CONTEXT_WORDS,
        doubting=_NON_SECRET_CONTEXT_WORDS,
        hint=_LONG_TOKEN_PATTERN,
    ),
    Recognizer(
        "random_key",
        r"[\w+/-]{32,}+=*+",
        _looks_random,
        0.3,
        supporting=_SECRET_CONTEXT_WORDS,
        doubting=_NON_SECRET_CONTEXT_WORDS,
        hint=_LONG_TOKEN_PATTERN,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.3,
        supporting="ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(-].)(?<![0-9)] .)[0-9]{2,4}\)?(?:[ ./-][0-9]{2,8}+){1,4}+",
        _is_phone_number,
        0.3,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    def adjusted(context: Column) -> Column:
        def has(words: str) -> Column:
            return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

        score = (
            recognizer.score
            + _SUPPORT * has(recognizer.supporting)
            - _DOUBT * has(recognizer.doubting)
        )
        return F.round(F.least(score, F.lit(1.0)), 2)

    return let(
        F.concat_ws(" ", F.right(before, F.lit(_BEFORE)), F.left(after, F.lit(_AFTER))),
        adjusted,
    )


def _matches_or_empty(condition: Column, found: Column) -> Column:
    return F.when(condition, found).otherwise(F.array().cast(_MATCHES_TYPE))


def _find_matches(text: Column, recognizer: Recognizer, order: int) -> Column:
    """The confirmed matches. Their positions follow from the lengths of all matches and of the gaps between them."""

    def placed(matches: Column, gaps: Column) -> Column:
        def span(end: Column, number: Column) -> Column:
            fields = F.struct(
                (end - F.length(matches[number])).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_with_context(recognizer, gaps[number], gaps[number + 1]).alias(
                    "score"
                ),
            )
            return F.when(recognizer.confirms(matches[number]), fields)

        ends = running_totals(
            F.transform(
                matches, lambda match, number: F.length(gaps[number]) + F.length(match)
            )
        )
        return F.array_compact(F.transform(ends, span))

    def confirmed(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: placed(matches, gaps)
        )
        return _matches_or_empty(F.exists(matches, recognizer.confirms), spans)

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), confirmed)


def detect_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """The spans of a whole text that score ``min_score`` or more, as an array of kind, start, end and score.

    Positions are code points from 0, the end exclusive. Spans go by start, ties in the order of the
    recognizers, and those of different kinds may overlap. A null or empty text has none.
    """
    found = [
        _matches_or_empty(
            text.rlike(hint),
            F.concat(
                *(_find_matches(text, recognizer, order) for order, recognizer in alike)
            ),
        )
        for hint, alike in groupby(
            enumerate(recognizers), lambda numbered: numbered[1].hint
        )
    ]
    kept = F.sort_array(
        F.filter(F.concat(*found), lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        kept, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each of its sorted ``spans`` replaced by its kind, like ``[EMAIL]``.

    Spans that overlap become one, named after the first.
    """

    def rewrite(
        spans: Column, ends: Column, cut: Callable[[Column, Column], Column]
    ) -> Column:
        # As many spans have ended at the n-th lowest end as have begun before the next start.
        def up_to(span: Column, number: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= ends[number],
                F.concat(cut(ends[number], span["start"]), label),
            )

        return F.concat(
            F.array_join(F.transform(spans, up_to), ""),
            cut(F.element_at(ends, -1), F.length(text)),
        )

    def given(spans: Column) -> Column:
        sorted_ends = F.sort_array(
            F.array_append(
                F.transform(spans, lambda span: span["end"]), F.lit(0).cast("long")
            )
        )
        rewritten = let(
            sorted_ends,
            lambda ends: with_slicer(text, lambda cut: rewrite(spans, ends, cut)),
        )
        return F.when(F.size(spans) > 0, rewritten).otherwise(text)

    return let(spans, given)


def find_pii(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), its doc_id and the ``spans`` of ``personal_spans``; no shuffle.

    Texts of any length are searched whole. Repeated rows and null ids are treated like any other,
    other columns are ignored, and an empty table gives no rows.
    """
    # As the output of a generator, the spans are computed once however often later steps mention them.
    spans = F.explode(
        F.array(detect_pii_spans(F.col("text").cast("string"), min_score))
    )
    return documents.select("doc_id", spans.alias("spans"))


def mask_pii(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """All rows and columns of ``documents``, with the personal data in ``text`` masked. Null stays null."""
    text = F.col("text").cast("string")
    return documents.withColumn(
        "text", F.explode(F.array(mask_spans(text, detect_pii_spans(text, min_score))))
    )
