"""Personal data in documents: found, checked, scored and masked.

Method: regular expressions propose spans, validators confirm them (address
parts up to 255, digit counts, the Luhn and mod-97 checksums), and words near
a span adjust its score. All steps are DataFrame expressions.

A kind's matches and the texts before them come from the same pattern, so
adding up their lengths gives each match's place. The patterns use possessive
quantifiers, and those that begin with a run of characters start only at the
run's beginning or where the last match ended. That keeps the leftmost matches
as they are, and the time linear on long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import as_variable, running, whole_text

# Characters before and after a span in which context words count.
NEARBY = 40

# Score from which a span is reported.
LEAST_SCORE = 0.6


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def address_parts(match: Column) -> Column:
    """Four numbers up to 255, with or without leading zeros."""
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)(?:\.|$)){4}$")


def luhn(match: Column) -> Column:
    return F.length(digits(match)).between(12, 19) & F.call_function("luhn_check", digits(match))


def mod_97(match: Column) -> Column:
    """The first four characters go to the end, letters become 10 to 35, and the number's remainder by 97 is 1."""
    plain = F.regexp_replace(match, " ", "")
    characters = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    step = lambda rest, c: F.when(c == "", rest).when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(characters, F.lit(0), step) == 1


# Characters of an IBAN, and the countries whose IBANs are that long.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """Groups of four and a rest, as long as the country's IBANs are, so that a word that follows is left out. Other countries' may have any length."""
    rest = lambda n: f" ?[A-Z0-9]{{{n}}}" if n else ""
    known = [f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}{rest(length % 4)}" for length, codes in IBAN_LENGTHS.items()]
    return r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join([*known, "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]) + r")\b"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: the pattern that proposes it, what a text must hold for it, and what confirms a match.

    ``score`` counts without context words nearby, and ``context`` words add
    ``bonus``.
    """

    name: str
    pattern: str
    gate: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    bonus: float


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), 0.9, "mail|contact|write", 0.1),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", address_parts, 0.7, "ip|address|host|server", 0.3),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", r"[0-9](?:[ -]?[0-9]){11}", luhn, 0.8, "card|visa|credit|pay", 0.2),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(digits(m)).between(9, 15), 0.7, "phone|tel|call|fax|mobile", 0.3),
    Kind("iban", iban_pattern(), r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", mod_97, 0.9, "iban|account|bank|konto", 0.1),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", lambda m: F.lit(True), 0.4, "ssn|social|security|tax", 0.5),
)


def gather(texts: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of the texts between matches, what ``join`` makes of it and those gathered before. Short ones without letters part the entries of a list and are passed over."""
    counting = F.transform(texts, lambda text: F.when(text.rlike(r"\p{L}") | (F.length(text) > NEARBY), text).otherwise(""))
    return running(counting, F.lit(""), "string", join)


def pieces(kind: Kind, text: Column, context: bool = True) -> Column:
    """The text cut at a kind's matches: ``before``, ``match`` and, if wanted, the text near the match on its left and right.

    The match is null for what follows the last one. Other matches of the kind
    don't count as distance, so all entries of a list are near the words around
    it. Empty where the gate fails.
    """
    shape = "array<struct<before:string,match:string,left:string,right:string>>"
    matches, none = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.array().cast("array<string>")

    def cut(before: Column) -> Column:
        left = gather(before, lambda seen, piece: F.right(F.concat(seen, piece), F.lit(NEARBY))) if context else none
        right = F.reverse(gather(F.reverse(before), lambda seen, piece: F.left(F.concat(piece, seen), F.lit(NEARBY)))) if context else none
        return F.arrays_zip(before, matches, left, F.slice(right, F.lit(2), F.size(before))).cast(shape)

    return F.when(text.rlike(kind.gate), as_variable(F.split(text, kind.pattern, -1), cut)).otherwise(F.array().cast(shape))


def score(kind: Kind, piece: Column) -> Column:
    """A match's score; 0 if it isn't confirmed."""
    nearby = F.lower(F.concat_ws("\n", piece["left"], piece["right"])).rlike(kind.context)
    return F.when(piece["match"].isNotNull() & kind.valid(piece["match"]), kind.score + F.when(nearby, kind.bonus).otherwise(0.0)).otherwise(0.0)


def spans(kind: Kind, order: int, text: Column) -> Column:
    """A kind's reported spans, with places in characters from 0 and the end exclusive."""
    match_length = lambda piece: F.coalesce(F.length(piece["match"]), F.lit(0))

    def place(found: Column) -> Column:
        lengths = F.transform(found, lambda piece: F.length(piece["before"]) + match_length(piece))
        ends = running(lengths, F.lit(0), "int", lambda total, length: total + length)
        return F.zip_with(found, ends, lambda piece, end: F.struct((end - match_length(piece)).alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind.name).alias("kind"), score(kind, piece).alias("score")))

    return F.filter(as_variable(pieces(kind, text), place), lambda span: span["score"] >= LEAST_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document: ``doc_id`` and ``spans``, ordered by start and kind.

    A span has ``start``, ``end``, ``kind`` and ``score``. Matches of one kind
    don't overlap; those of different kinds may. A null or empty text has no
    spans. Repeated rows and null ids are kept; other columns of ``docs`` are
    not used.
    """
    rows = docs.select("doc_id", whole_text().alias("whole"))
    found = F.concat(*(spans(kind, order, F.col("whole")) for order, kind in enumerate(KINDS)))
    return rows.select("doc_id", F.array_sort(found).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs``, with each span of personal data in ``text`` replaced by its kind, like ``[EMAIL]``.

    Kinds are masked one after another, so where two overlap the first of
    ``KINDS`` is masked, and then what is left of the other if it still counts.
    A null text stays null.
    """
    for kind in KINDS:
        masked = F.transform(
            pieces(kind, F.col("text"), context=kind.score < LEAST_SCORE),
            lambda piece: F.concat(piece["before"], F.when(score(kind, piece) >= LEAST_SCORE, f"[{kind.name.upper()}]").otherwise(F.coalesce(piece["match"], F.lit("")))),
        )
        docs = docs.withColumn("text", F.when(F.col("text").rlike(kind.gate), F.array_join(masked, "")).otherwise(F.col("text")))
    return docs
