"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a Spark column expression, so texts never leave the JVM. Quantifiers are possessive
and a match may only start where a longer one could not have started earlier, so a scan stays
linear in the text, however long its runs of digits or letters are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
"""How far before a span its context words are looked for. Earlier matches of the same kind don't
count, so one word serves a whole list."""
CONTEXT_BONUS = 0.3
LEAST_VARIETY = 8
"""Keys and tokens hold at least so many different characters."""
MIN_SCORE = 0.5
"""Spans that score less are not reported."""


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap pattern without which no match is possible; ``score`` is what a confirmed
    span scores before context. Kinds that score under MIN_SCORE need a context word.
    """

    name: str
    hint: str
    pattern: str
    context: str
    score: float


_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
"""Countries by the length of their account numbers."""


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them; of any length elsewhere."""
    ways = []
    for length, countries in _IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        end = f"(?: ?[A-Z0-9]{{{rest}}})" if rest else ""
        ways.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{end}")
    known = "|".join(_IBAN_LENGTHS.values()).replace(" ", "|")
    ways.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(ways)})(?![A-Za-z0-9])"


_LOCAL = r"[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write", 0.9),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+", r"\bip\b|address|host|server", 0.6),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", "card|visa|credit|payment", 0.6),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"phone|\btel|call|mobile|fax", 0.6),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _iban_pattern(), "iban|account|bank|konto", 0.7),
    Kind("national_phone", "[0-9]{3}[ .-][0-9]{4}", r"(?<![+0-9] ?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", r"phone|\btel|call|mobile|fax", 0.3),
    Kind("secret", "(?i)secret|passw|token|key", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+", r"""(secret|passw(or)?d|token|key)["']?\s*[:=]\s*["']?$""", 0.3),
    Kind("social_security", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"social security|\bssn\b", 0.3),
)
BASE_KINDS = ("email", "ip", "card", "phone")
"""Kinds whose confirmed spans are always reported, with or without context."""

_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_IBAN_SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled; the digits of all results add up to tens."""
    length = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when((length - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), length), F.lit(0), add) % 10 == 0


def _passes_mod_97(match: Column) -> Column:
    """The account number, its first four characters moved to the end, leaves 1 divided by 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    symbols = F.transform(
        F.sequence(F.lit(1), F.length(turned)),
        lambda i: F.position(F.substring(turned, i, F.lit(1)), F.lit(_IBAN_SYMBOLS)) - 1,
    )
    return F.aggregate(symbols, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(13, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return _passes_mod_97(match)
    if kind == "secret":
        varied = F.size(F.array_distinct(F.split(match, ""))) >= LEAST_VARIETY
        return varied & match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


def _spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind.

    Each match is taken together with the text since the previous match, so positions are running
    sums of lengths and no text is searched twice.
    """
    whole = F.lit(rf"\G((?s:.*?))({kind.pattern})")
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, whole, F.lit(1)).alias("before"),
        F.regexp_extract_all(text, whole, F.lit(2)).alias("match"),
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("near"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))

    def place(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        end = begin + F.length(piece["match"])
        near = F.right(F.concat(done["near"], F.lower(F.right(piece["before"], F.lit(CONTEXT_CHARS)))), F.lit(CONTEXT_CHARS))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        keep = _confirmed(kind.name, piece["match"]) & (score >= MIN_SCORE)
        return F.struct(
            end.alias("at"),
            near.alias("near"),
            F.when(keep, F.concat(done["spans"], F.array(span).cast(_SPANS))).otherwise(done["spans"]).alias("spans"),
        )

    found = F.aggregate(pieces, start, place, lambda done: done["spans"])
    return F.when(text.rlike(kind.hint), found).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def personal_data(text: Column) -> Column:
    """Spans of personal data in ``text``: array of (kind, start, end, score).

    Positions count code points from 0, ``end`` is exclusive. Spans come in the order of KINDS,
    then by start; spans of different kinds may overlap. Null and empty texts give an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans_of(text, kind) for kind in KINDS])


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as ``[email]``.

    Of overlapping spans the first to start names the mask, and all of them are hidden. A null
    text stays null.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    cut = "array<struct<from:int,start:int,kind:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {cut})").alias("cuts"))

    def add(done: Column, span: Column) -> Column:
        piece = F.array(F.struct(done["at"], span["start"], span["kind"])).cast(cut)
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["cuts"], piece)).otherwise(done["cuts"]).alias("cuts"),
        )

    def rebuilt(done: Column) -> Column:
        kept = F.transform(
            done["cuts"],
            lambda c: F.concat(F.substring(text, c["from"] + 1, c["start"] - c["from"]), F.lit("["), c["kind"], F.lit("]")),
        )
        return F.concat(F.array_join(kept, ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, add, rebuilt)).otherwise(text)


def without_personal_data(text: Column) -> Column:
    """``text`` with all its personal data masked; a null text stays null."""
    # As the only element of an array, the spans are found once however often the mask uses them.
    return F.aggregate(F.array(personal_data(text)), text, masked)
