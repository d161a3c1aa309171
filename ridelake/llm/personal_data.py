"""Personal data in texts: patterns propose spans, checksums confirm them, and words before them adjust their score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans of additional kinds are reported from this score on.
LEAST_SCORE = 0.7
#: Characters before a span in which context words count.
CONTEXT = 40
#: Matches whose positions are summed in one pass; longer lists are summed in several.
_PASS = 512
_MARK, _OTHER = "\x01", "\x02"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``needs`` must occur in a text for the pattern to match at all."""

    name: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]
    context: str
    score: float
    always: bool = False


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def _is_ip(span: Column) -> Column:
    small = lambda part: let(F.regexp_replace(part, "^0+", ""), lambda n: (F.length(n) <= 3) & (F.concat(F.lit("0"), F.substring(n, 1, 3)).cast("int") <= 255))
    return F.forall(F.split(span, r"\."), small)


def _is_card(span: Column) -> Column:
    return let(_digits(span), lambda n: F.length(n).between(13, 19) & F.call_function("luhn_check", n))


def _is_iban(span: Column) -> Column:
    """Country and check digits moved to the end, letters read as 10 to 35, the number leaves 1 modulo 97."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    moved = let(plain, lambda s: F.concat(F.substring(s, 5, 64), F.substring(s, 1, 4)))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    step = lambda total, c: F.when(c >= "A", total * 100 + value(c)).otherwise(total * 10 + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda total, c: F.when(c == "", total).otherwise(step(total, c))) == 1


#: Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Exactly as many characters as the country's numbers have, so that words after a number do not join it."""
    forms = (f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


# Quantifiers are possessive and starts are anchored to the start of a run wherever that finds the same
# spans, so that a long run of one kind of character takes linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda s: F.lit(True), "mail|contact|write", 0.8, True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip, "ip|host|server|address", 0.8, True),
    Kind("card", r"[0-9]++(?:(?<=[0-9][0-9])|(?=[ -][0-9]))(?:[ -][0-9]++)*+", "", _is_card, "card|visa|credit|pay", 0.8, True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda s: F.length(_digits(s)).between(9, 15), "call|phone|tel|mobile", 0.8, True),
    Kind("iban", _iban_pattern(), "", _is_iban, "iban|account|bank|konto|compte|cuenta", 0.8),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", lambda s: ~s.rlike("^(?:000|666|9)"), "ssn|social|security|passport|identity", 0.5),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", "", lambda s: s.rlike("[0-9]") & s.rlike("[A-Za-z]"), "token|secret|password|passwd|api.?key|credential|bearer", 0.5),
)


def _located(parts: Column) -> Column:
    """Start, text and preceding characters of every second part, counting characters from the first part."""
    row = lambda at, i, last, out: F.struct(at.alias("at"), i.alias("i"), last.alias("last"), out.alias("out"))
    none = F.expr("cast(array() as array<struct<start:int,span:string,before:string>>)")

    def step(acc: Column, part: Column) -> Column:
        found = F.struct(acc["at"].alias("start"), part.alias("span"), acc["last"].alias("before"))
        out = F.when(acc["i"] % 2 == 1, F.concat(acc["out"], F.array(found))).otherwise(acc["out"])
        return row(acc["at"] + F.length(part), acc["i"] + 1, F.right(part, F.lit(CONTEXT)), out)

    def block(at: Column, some: Column) -> Column:
        return F.aggregate(some, row(at, F.lit(0), F.lit(""), none), step, lambda acc: acc["out"])

    def blocks(all_: Column) -> Column:
        some = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _PASS).cast("int")), lambda b: F.slice(all_, b * _PASS + 1, F.lit(_PASS)))
        begins = lambda s: F.aggregate(
            s, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("out")),
            lambda acc, x: F.struct((acc["at"] + F.length(F.array_join(x, ""))).alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out")),
            lambda acc: acc["out"],
        )
        return let(some, lambda s: F.flatten(F.zip_with(begins(s), s, block)))

    return let(parts, lambda p: F.when(F.size(p) <= _PASS, block(F.lit(0), p)).otherwise(blocks(p)))


def _spans(text: Column, kind: Kind) -> Column:
    """Array of ``kind``, ``start``, ``end`` and ``score``, in order of start."""
    parts = F.split(F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}"), _MARK)
    score = lambda x: F.lit(kind.score) + F.when(F.lower(x["before"]).rlike(rf"\b(?:{kind.context})"), 0.2).otherwise(0.0)
    found = F.filter(_located(parts), lambda x: kind.is_valid(x["span"]))
    spans = F.transform(found, lambda x: F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), (x["start"] + F.length(x["span"])).alias("end"), score(x).alias("score")))
    if not kind.always:
        spans = F.filter(spans, lambda x: x["score"] >= LEAST_SCORE)
    possible = text.rlike(kind.pattern) & (text.contains(kind.needs) if kind.needs else F.lit(True))
    if kind.needs:
        possible = F.when(text.contains(kind.needs), text.rlike(kind.pattern)).otherwise(False)
    return F.when(possible, spans).otherwise(F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column for each kind in ``KINDS``: array of ``kind``, ``start``, ``end`` and ``score``.

    Positions count characters from 0, the end is exclusive. Spans of one kind do not overlap. E-mail addresses, IP
    addresses, payment cards and international phone numbers are reported whenever their checks pass; account
    numbers, national ids and secrets when their score reaches ``LEAST_SCORE``. Null and empty texts
    have none. Existing columns of these names are replaced.
    """
    clean = docs.withColumn("_clean", F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(_MARK), F.lit(_OTHER)))
    return clean.withColumns({kind.name: _spans(F.col("_clean"), kind) for kind in KINDS}).drop("_clean")


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of the kinds, comma-joined."""
    return F.array_join(F.transform(F.concat(*kinds), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
