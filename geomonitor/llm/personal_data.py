"""Personal data found by fixed forms and by the contexts these appear in.

Entities of well-known form (addresses, numbers, keys) are the seeds. The word and the
two words before a seed make lexical patterns; values among them all count as one word. Patterns and the values they precede form a graph that is scored in
rounds: a pattern is trusted when most of its values are known, and the values of trusted
patterns become known in turn. Values after trusted patterns are reported although no fixed form
describes them. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Forms of each kind. Possessive repeats and look-behinds only save the engine from trying again
#: where no match can start or end.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{32,128}+(?![A-Za-z0-9])",
}
#: Kinds that count as found by form alone; the others only seed patterns.
BASE_KINDS = ("email", "ip", "card", "phone")
#: A run without white space that holds a digit or an @ sign: what a pattern may point to.
VALUE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: The last words before a place, read backwards. Values count as one word, several in a row too;
#: four are enough to hold two words of letters with signs between them and the place.
_RUN_OF_VALUES = r"[^\s0-9@]*+[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+"
LAST_WORDS = rf"^(?:\s*+(?:{_RUN_OF_VALUES}|\S++)){{0,4}}+\s?"
#: Quotes, brackets and other signs before and after a value that are not part of it.
OPENING, CLOSING = r"^[^\p{L}\p{N}+]+", r"[^\p{L}\p{N}]+$"


def _matches(kind: str, pattern: str) -> Column:
    """All matches in ``text``: kind, characters between the match before and this one, text, and the last words between."""
    text = F.col("text")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(F.filter(parts, lambda x: x["match"].isNotNull()), lambda x: F.struct(
        F.lit(kind).alias("kind"), F.length(x["gap"]).alias("gap"), x["match"].alias("value"), F.reverse(F.regexp_extract(F.reverse(x["gap"]), LAST_WORDS, 0)).alias("left")))


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit at the end of a run of digits is right."""
    figures = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    doubled = lambda c, i: F.when(i % 2 == 1, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") * 2 / 10).cast("int")).otherwise(c.cast("int"))
    return F.aggregate(F.transform(figures, doubled), F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of a form is an entity of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return (
        F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(F.lit(False)))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(F.lit(True)))


def _entities(rows: DataFrame) -> DataFrame:
    """Every match with its place in the text, in characters, and its ``contexts``: the last two words before it, and the last one.

    Values before it stand as 0 there, several in a row as one.
    """
    found = rows.select("row", F.explode("found").alias("f")).select("row", "f.*")
    order = Window.partitionBy("row", "kind").orderBy("number")
    earlier = F.concat(F.when(F.col("number") > 1, "0").otherwise(""), F.lag("left").over(order), F.lit("0"))
    plain = F.regexp_replace(F.concat(F.coalesce(earlier, F.lit("")), "left"), VALUE, "0")
    before = F.lower(F.regexp_replace(plain, r"(?<!\S)0(?:\s+0(?!\S))+", "0"))
    words = F.array(*(F.regexp_extract("before", rf"(?<!\S)({some})\s+[^\s\p{{L}}\p{{N}}]*$", 1) for some in (r"\S+\s+\S+", r"\S+")))
    return found.select("row", F.posexplode("matches").alias("number", "m")).select("row", "number", "m.*") \
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(order).cast("bigint")) \
        .withColumn("start", F.col("end") - F.length("value")).withColumn("before", before) \
        .withColumn("contexts", F.array_except(words, F.array(F.lit(""), F.lit("0")))).drop("gap", "number", "left", "before")


def trusted_patterns(edges: DataFrame, confidence: float = 0.8, support: int = 3) -> DataFrame:
    """Patterns whose values are mostly known, as ``(context, kind)``.

    ``edges`` holds distinct ``(context, value, kind)``; ``kind`` is null where the value's form
    says nothing. A pattern is trusted for a kind when at least ``support`` distinct values, and a
    share of ``confidence`` of all it precedes, are known to be of that kind. Trust spreads until no
    further value becomes known.
    """
    known = edges.where("kind is not null").select("value", "kind").distinct()
    totals = edges.groupBy("context").agg(F.countDistinct("value").alias("total"))
    while True:
        hits = edges.select("context", "value").distinct().join(known, "value").groupBy("context", "kind").agg(F.count("*").alias("hits"))
        trusted = stored(hits.where(F.col("hits") >= support).join(totals, "context").where(F.col("hits") >= confidence * F.col("total"))
                         .groupBy("context").agg(F.max_by("kind", F.struct("hits", "kind")).alias("kind")), "patterns")
        reached = edges.select("context", "value").join(trusted, "context").select("value", "kind").distinct()
        new = stored(reached.join(known, ["value", "kind"], "left_anti"), "instances")
        if new.isEmpty():
            return trusted
        known = known.union(new)


def find_personal_data(docs: DataFrame, **scoring) -> DataFrame:
    """Personal data in every text of ``docs`` (``doc_id``, ``text``; null: empty).

    Returns a row per row: ``doc_id``, ``text_key`` (hash of the text), ``base`` (entities of the
    fixed forms) and ``spans`` (those and what trusted patterns add, without overlaps). Both are
    arrays of ``(kind, start, end)`` in characters from 0, end exclusive, ordered by kind (email,
    ip, card, phone, secret) and start. ``scoring`` goes to ``trusted_patterns``. Repeated rows
    and null ids are kept apart; other columns are ignored.
    """
    found = [F.struct(_matches(kind, form).alias("matches")) for kind, form in (FORMS | {"value": VALUE}).items()]
    # Texts without a digit or an @ sign hold nothing to look at.
    some = F.col("text").rlike("[0-9@]")
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
                  .select("doc_id", "text_key", F.monotonically_increasing_id().alias("row"), F.when(some, F.array(*found)).alias("found")), "matches")
    entities = _entities(rows)
    by_form = entities.where("kind != 'value'").where(_holds(F.col("kind"), F.col("value"))).where(F.col("kind").isin(*BASE_KINDS))
    bare = F.length(F.regexp_extract("value", OPENING, 0))
    values = entities.where("kind = 'value'").withColumn("start", F.col("start") + bare).withColumn("value", F.regexp_replace("value", f"{OPENING}|{CLOSING}", "")) \
        .where("value != ''").withColumn("end", F.col("start") + F.length("value")).drop("kind")
    # An entity may hold white space; it is one value, and the runs inside it are none.
    entity = F.col("kind").isNotNull()
    inside = F.max(F.when(entity, F.col("end"))).over(Window.partitionBy("row").orderBy("start", entity.desc()).rowsBetween(Window.unboundedPreceding, 0))
    seen = by_form.unionByName(values, allowMissingColumns=True).withColumn("inside", inside).where(entity | (F.coalesce("inside", F.lit(0)) <= F.col("start"))).withColumn("context", F.explode("contexts"))
    form = reduce(lambda c, k: c.when(F.col("value").rlike(f"^(?:{FORMS[k]})$") & _holds(F.lit(k), F.col("value")), F.lit(k)), FORMS, F.when(F.lit(False), F.lit("")))
    trusted = trusted_patterns(stored(seen.select("context", "value", F.coalesce("kind", form).alias("kind")).distinct(), "contexts"), **scoring)
    # Where both patterns are trusted, the one of two words tells the kind.
    added = values.select("row", "start", "end", F.explode("contexts").alias("context")).join(trusted, "context").groupBy("row", "start", "end") \
        .agg(F.max_by("kind", F.struct(F.col("context").rlike(r"\s"), "kind")).alias("kind")).select("row", "kind", "start", "end")
    both = by_form.select("row", "kind", "start", "end").withColumn("base", F.lit(True)).union(added.withColumn("base", F.lit(False)))
    base_only = lambda column: F.when(F.col("base"), F.col(column))
    order = Window.partitionBy("row").orderBy("start", F.col("base").desc(), "end")
    free = both.withColumn("before", F.max(base_only("end")).over(order.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("after", F.min(base_only("start")).over(order.rowsBetween(1, Window.unboundedFollowing))) \
        .where(F.col("base") | ((F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))))
    rank = reduce(lambda c, k: c.when(F.col("kind") == k[1], F.lit(k[0])), enumerate(FORMS), F.when(F.lit(False), F.lit(0)))
    span = F.struct(rank.alias("rank"), "start", "end", "kind")
    plain = lambda name: F.transform(F.array_sort(F.coalesce(name, F.array())), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    spans = free.groupBy("row").agg(F.collect_list(F.when(F.col("base"), span)).alias("base"), F.collect_list(span).alias("spans"))
    return rows.drop("found").join(spans, "row", "left").select("doc_id", "text_key", plain("base").alias("base"), plain("spans").alias("spans"))


def spans_as_text(spans: str) -> Column:
    """``kind:start:end`` of every span of a column, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_personal_data(docs: DataFrame, **scoring) -> DataFrame:
    """``docs`` with every span found replaced by its kind in brackets; ``n_chars`` follows, if there.

    Where spans of different kinds overlap, the first one is masked and the rest of the other too.
    """
    found = find_personal_data(docs, **scoring).where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key")) \
        .agg(F.first("spans").alias("spans"))
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("span_id")) & (F.col("key") == F.col("span_key")), "left")
    text = F.col("row.text")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.concat(done["parts"], F.when(s["start"] >= done["at"], F.array(
            text.substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.concat(F.lit("["), s["kind"], F.lit("]")))).otherwise(F.array().cast("array<string>"))).alias("parts"))
    end = lambda done: F.concat(F.array_join(done["parts"], ""), text.substr((done["at"] + 1).cast("int"), F.length(text)))
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate(ordered, start, step, end))
    result = joined.select("row", masked.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("bigint")}
    return result.select(*[(new[n] if n in new else F.col("row")[n]).alias(n) for n in names])
