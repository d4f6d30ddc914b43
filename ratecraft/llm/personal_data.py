"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything runs as Spark SQL expressions. Possessive quantifiers, and matches
that may only start where a run of characters starts, keep matching linear on
very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import read


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(number, -k, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number passes its mod-97 checksum."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, k: Column) -> Column:
        code = F.ascii(F.substring(turned, k, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float  # of a confirmed span without context; at least THRESHOLD: reported anyway
    context: str  # words that raise the score when they stand near a span


#: Spans with at least this score are reported, and context words add this much.
THRESHOLD, CONTEXT_BONUS, CONTEXT_CHARS = 0.5, 0.4, 40

#: A word just before a number that says it is something else, whatever stands around it.
OTHER_LABEL = r"(?i)\b(?:ids?|order|invoice|item|part|ref|reference|serial|ticket)\W*$"
#: Text between two numbers of one list.
LISTED = r"(?i)^\W*(?:(?:and|or)\W+)?$"

KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++",
         lambda m: F.when(F.length(digits(m)).between(14, 19), passes_luhn(digits(m))).otherwise(False), 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(10, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda m: passes_mod97(F.regexp_replace(m, " ", "")), 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|0000$"), 0.3, "ssn|social|security"),
    Kind("local_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
         lambda m: F.lit(True), 0.3, "phone|call|tel|mobile|fax"),
)
BASE = ("email", "ip", "card", "phone")


def _found(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind, as structs that sort by start and then kind."""
    # The text between matches gives their positions: each span follows a gap.
    gaps, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    steps = F.zip_with(F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))),
                       F.slice(gaps, 2, F.size(gaps)), lambda at, after: F.struct(at["gap"].alias("gap"), at["match"].alias("match"), after.alias("after")))
    context = rf"(?i)\b(?:{kind.context})"

    def step(state: Column, at: Column) -> Column:
        start = state["at"] + F.length(at["gap"])
        end = start + F.coalesce(F.length(at["match"]), F.lit(0))
        before = F.right(F.concat(state["before"], F.right(at["gap"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
        near = F.coalesce((before.rlike(context) | F.substring(at["after"], 1, CONTEXT_CHARS).rlike(context) | state["near"] & at["gap"].rlike(LISTED))
                          & ~before.rlike(OTHER_LABEL), F.lit(False))
        score = F.lit(kind.score) + F.when(near, min(CONTEXT_BONUS, 1 - kind.score)).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        reported = at["match"].isNotNull() & kind.valid(at["match"]) & (score >= THRESHOLD)
        more = F.when(reported, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        last = F.right(F.concat(before, F.coalesce(at["match"], F.lit(""))), F.lit(CONTEXT_CHARS))
        return F.struct(end.alias("at"), more.alias("spans"), last.alias("before"), near.alias("near"))

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans"), F.lit("").alias("before"), F.lit(False).alias("near")), step, lambda state: state["spans"])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: the personal data of each whole text, ordered by start and kind.

    Each span has start, order, end (exclusive; both count code points), kind
    and score. E-mail and IP addresses, payment cards and international phone
    numbers are always reported once confirmed; bank accounts must pass mod-97;
    social-security and local phone numbers need a context word near them, or before the list they
    stand in, and no other label such as "order" just before them.
    Kinds are searched independently, so their spans may overlap. Null and
    empty texts have no spans; an existing ``spans`` column is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("spans", F.array_sort(F.concat(*(_found(text, kind, k) for k, kind in enumerate(KINDS)))))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` by its kind in angle brackets, such as ``<email>``.

    Of overlapping spans the first names the mask and all are covered. Texts
    without personal data, nulls included, and all other columns stay as they are.
    """
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], gap)).otherwise(state["out"]).alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, finish)
    names = [f"_own_{name}" if name == "spans" else name for name in docs.columns]
    found = find_personal_data(docs.toDF(*names), text_col)
    return found.withColumn(text_col, F.when(F.size("spans") > 0, masked).otherwise(text)).select(*names).toDF(*docs.columns)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in all documents."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("spans", lambda s: s["order"] < len(BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
