"""Personal data and the terms that give it away, in DataFrame functions only.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each value
found is a protected entity. How much a term reveals about an entity is estimated from
the whole corpus: the pointwise mutual information of term and entity over all distinct
lines, as a share of the entity's own information. Terms above one threshold are
generalised to their first letter, above a higher one removed, in every document that
holds the entity.

Most personal data stands in a single line, where any rare word looks telling. Such values
are therefore pooled with their kin: addresses of one mail host or network, cards of one
issuer, phone numbers of one area. A term must stand beside the pool in two lines, or in
two lines of the document itself; each term is also given one more line, in which the
entity is as likely as anywhere. A line copied to many documents is one observation, and
long lines are read in stretches, so that a line's entities never meet all of its terms.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import stored
from stationlake.operators.joins import bounded_broadcast

# A match starts where a run of its first characters starts or where the last match ended:
# other starts inside a run can only fail in the same way, at a cost that grows with its
# square. Possessive loops need no stack, so runs may be of any length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}{4,}+"
# An e-mail address, passed over whole, or a term that does not run into one.
OUTSIDE = PATTERNS["email"] + "|" + TERM + r"(?![A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++\.[A-Za-z0-9-])"
TERMS = {"generalise": "general_term", "remove": "removed_term"}
STRETCH = r"[^\n]{1,300}[^\s]{0,100}"  # a line, or the next part of a long one
BLOCK = 500  # matches gathered at once: appending one by one copies all earlier ones each time
SPANS = "array<struct<start:long,end:long,kind:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def find_spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Spans (code points, end exclusive) of the pattern's matches that ``keep`` accepts.
    The pieces between matches give their places."""
    steps = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    blocks = F.transform(F.array(steps), lambda a: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(a) - 1) / BLOCK).cast("int")), lambda k: F.slice(a, k * BLOCK + 1, F.lit(BLOCK))))[0]
    start = lambda at: F.struct(at.cast("long").alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(x["match"].isNotNull() & keep(x["match"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def gather(state: Column, block: Column) -> Column:
        return F.aggregate(block, start(state["at"]), step, lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], s["found"]).alias("found")))

    return F.aggregate(blocks, start(F.lit(0)), gather, lambda s: s["found"])


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text, by kind and start; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    sign = {"email": "@", "phone": "+", "ip": "."}
    none = F.array().cast(SPANS)
    found = []
    for kind, pattern in PATTERNS.items():
        spans = find_spans(text, kind, pattern, lambda m, kind=kind: _valid(kind, m))
        found.append(F.when(F.contains(text, F.lit(sign[kind])), spans).otherwise(none) if kind in sign else spans)
    return F.concat(*found)


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind in the order of ``PATTERNS``, terms last."""
    kinds = F.array(*[F.lit(k) for k in (*PATTERNS, *TERMS.values())])
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.sort_array(ranked), lambda r: r["span"])


def _values(text: Column, spans: Column) -> Column:
    """The distinct values that ``spans``, the personal data of ``text``, stand for."""
    found = [F.filter(F.regexp_extract_all(text, F.lit(p), F.lit(0)), partial(_valid, k)) for k, p in PATTERNS.items()]
    return F.when(F.size(spans) > 0, F.array_distinct(F.concat(*found))).otherwise(F.array().cast("array<string>"))


def pool(value: Column) -> Column:
    """What a value shares with its kin: the mail host, the first two numbers of an IP
    address, five digits of a phone number or six of a card. Never itself a valid value."""
    host = F.concat(F.lit("@"), F.lower(F.substring_index(value, "@", -1)))
    network = F.concat(F.substring_index(value, ".", 2), F.lit("."))
    area = F.concat(F.lit("+"), F.left(_digits(value), F.lit(5)))
    return (F.when(F.contains(value, F.lit("@")), host).when(F.startswith(value, F.lit("+")), area)
            .when(F.contains(value, F.lit(".")), network).otherwise(F.left(_digits(value), F.lit(6))))


def _line_terms(line: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(TERM), F.lit(0)))


def revealing_terms(docs: DataFrame, generalise: float = 0.7, remove: float = 0.9) -> DataFrame:
    """``entity``, ``term``, ``action`` (``generalise`` or ``remove``) and ``n_both`` (distinct
    lines with both) for the terms of ``docs`` (``id``, ``text``) that reveal an entity: a
    value that stands in several lines, or the pool of those that stand in one. Terms are
    runs of four or more letters in lower case."""
    lines = docs.select(F.explode(F.regexp_extract_all("text", F.lit(STRETCH), F.lit(0))).alias("line"))
    holding = lines.where(F.col("line").rlike("@|[0-9]")).withColumn("spans", personal_data(F.col("line"))).where(F.size("spans") > 0)
    holding = holding.select(F.explode(_values(F.col("line"), F.col("spans"))).alias("value"), F.xxhash64("line").alias("place"), "line")
    holding = stored(holding.dropDuplicates(["value", "place"]), "entity-lines")
    repeated = holding.groupBy("value").count().where("count > 1").select("value", F.lit(True).alias("repeated"))
    entity = F.when(F.col("repeated"), F.col("value")).otherwise(pool(F.col("value")))
    holding = stored(holding.join(repeated, "value", "left").select(entity.alias("entity"), "place", "line").dropDuplicates(["entity", "place"]), "pooled-lines")
    entities = holding.groupBy("entity").agg(F.count("*").alias("n_entity"))
    beside = _line_terms(F.regexp_replace("line", PATTERNS["email"], " "))
    pairs = holding.select("entity", F.explode(beside).alias("term")).groupBy("entity", "term").agg(F.count("*").alias("n_both")).join(entities, "entity")

    # The empty term stands for the line itself: its count is the number of distinct lines.
    seen = lines.distinct().select(F.explode(F.concat(F.array(F.lit("")), _line_terms(F.col("line")))).alias("term"))
    seen = stored(seen.groupBy("term").agg(F.count("*").alias("n_term")), "term-lines")
    total = (seen.where("term = ''").first() or [None, 1])[1]
    likely = F.col("n_entity") / F.greatest(F.lit(total), F.col("n_entity") + 1)
    share = 1 - F.log2((F.col("n_both") + likely) / (F.col("n_term") + 1)) / F.log2(likely)
    action = F.when(share >= remove, "remove").when(share >= generalise, "generalise")
    return pairs.join(seen, "term").select("entity", "term", action.alias("action"), "n_both").where("action is not null")


def sanitise(docs: DataFrame, id: str = "doc_id", text: str = "text", broadcast_rows: int = 1_000_000, **thresholds: float) -> DataFrame:
    """One row per document: ``id``, ``base`` (spans of personal data) and ``spans`` (these
    and those of revealing terms, kinds ``general_term`` and ``removed_term``), in order.

    A null or empty text has no spans. Repeated rows stay as many rows with equal spans; a
    row without an id gets no terms. Other columns are ignored. ``thresholds`` go to
    ``revealing_terms``.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = docs.select("id", "text", personal_data(F.col("text")).alias("base"))
    values = _values(F.col("text"), F.col("base"))
    found = stored(found.select("id", F.xxhash64("text").alias("print"), in_order(F.col("base")).alias("base"), values.alias("values")), "personal-data")

    # Only terms that a document has are looked up: a frequent entity has many in all.
    revealing = stored(revealing_terms(docs, **thresholds), "revealing-terms")
    holders = found.where(F.size("values") > 0).select(F.col("id").alias("of"), "print", "values").dropDuplicates(["of", "print"])
    same = (F.col("of") == F.col("id")) & (F.col("print") == F.xxhash64("text"))
    holders = stored(holders.join(docs, same).drop("id").dropDuplicates(["of", "print"]), "holders")
    own = F.flatten(F.transform(F.regexp_extract_all(F.regexp_replace("text", PATTERNS["email"], " "), F.lit(STRETCH), F.lit(0)), _line_terms))
    terms = holders.select("of", "print", F.explode(own).alias("term")).groupBy("of", "print", "term").agg(F.count("*").alias("n_own"))
    terms = terms.join(revealing, "term").where("n_own > 1 or n_both > 1")
    entities = F.array_distinct(F.concat("values", F.transform("values", pool)))
    terms = terms.join(holders.select("of", "print", F.explode(entities).alias("entity")), ["of", "print", "entity"], "semi")
    terms = terms.groupBy("of", "print").agg(*[F.collect_set(F.when(F.col("action") == a, F.col("term"))).alias(a) for a in TERMS])
    listed = [find_spans(F.col("text"), kind, OUTSIDE, lambda m, a=a: F.array_contains(F.col(a), F.lower(m))) for a, kind in TERMS.items()]
    terms = holders.join(terms, ["of", "print"]).select("of", "print", F.concat(*listed).alias("terms"))

    terms = bounded_broadcast(stored(terms, "document-terms"), broadcast_rows).withColumnRenamed("print", "of_print")
    found = found.join(terms, (F.col("id") == F.col("of")) & (F.col("print") == F.col("of_print")), "left")
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(in_order(F.concat("base", "terms")))
    return found.select(F.col("id").alias(id), "base", spans.alias("spans"))


def redact(docs: DataFrame, spans: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the text of ``spans`` (from ``sanitise``) replaced: personal data by its
    kind in angle brackets, a general term by its first letter and ``*``, a removed term by
    nothing. Of overlapping spans the first one counts."""
    names, body = docs.columns, F.coalesce(F.col(text), F.lit(""))
    docs = docs.join(spans.select(F.col(id).alias("__of"), F.col("spans").alias("__spans")), F.col(id) == F.col("__of"))

    def step(state: Column, s: Column) -> Column:
        new = F.when(s["kind"] == TERMS["remove"], "").when(s["kind"] == TERMS["generalise"], F.concat(F.substring(body, s["start"] + 1, F.lit(1)), F.lit("*"))).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        more = F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(F.substring(body, state["at"] + 1, s["start"] - state["at"]), new)).alias("out"))
        return F.when(s["start"] >= state["at"], more).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    tail = lambda s: F.array_join(F.concat(s["out"], F.array(F.substring(body, s["at"] + 1, F.length(body).cast("long")))), "")
    return docs.withColumn(text, F.when(F.size("__spans") > 0, F.aggregate("__spans", start, step, tail)).otherwise(F.col(text))).select(*names)
