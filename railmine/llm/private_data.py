"""Find personal data in documents: addresses, numbers, and identifiers that stand where such data stands.

Emails, IP addresses, payment cards and phone numbers have known forms. They are also the seeds of a
bootstrap: the two words before an entity are a lexical pattern, and patterns and the identifiers they
introduce form a graph. Its scores are worked out in rounds. A pattern is as good as the share of its
identifiers that belong to a kind; an unknown identifier is as good as the best pattern that introduces
it. Good patterns then find identifiers whose form alone says nothing, such as a mistyped card number
after "card number".

Everything is DataFrame functions; rows of text never leave the JVM. The regular expressions use
possessive groups and start only where a run of characters starts, so they read each text in linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmine.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A space or brackets between two groups of digits.
_GAP = r"(?:\)[ .-]?\(?|[ .-]?\(| )(?=[0-9]++(?![A-Za-z]))"
#: What a pattern may find: five or more digits, also in groups as in "(415) 555-0123", or five or more
#: letters and digits without gaps, a digit among the first five.
IDENTIFIER = (
    rf"(?<![A-Za-z0-9])(?:(?:\((?=[0-9]++\)[ .-]?[0-9]))?+[0-9](?:(?:[._/-]|{_GAP})?[0-9]){{4,}}+(?:[._/-]?[A-Za-z0-9])*+"
    r"|[A-Za-z]{0,4}[0-9](?:[._/-]?[A-Za-z0-9]){4,}+)"
)
#: Characters before an entity in which its pattern is looked for.
CONTEXT = 60
ROUNDS = 3
#: Least seeds of a pattern, and the least score at which it finds new identifiers.
LEAST_SEEDS, CONFIDENT = 5, 0.8
_BLOCK = 256


def _running_sums(sizes: Column) -> Column:
    """Sum of all elements before each one; in two steps, so that long arrays don't take quadratic time."""
    add = lambda a, x: a + x
    total = lambda part: F.aggregate(part, F.lit(0), add)
    blocks = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / F.lit(_BLOCK)).cast("int"))
    block = lambda b: F.slice(sizes, b * _BLOCK + 1, F.lit(_BLOCK))
    sums = F.transform(blocks, lambda b: total(block(b)))
    within = lambda b: F.transform(block(b), lambda _, i: total(F.slice(sums, F.lit(1), b)) + total(F.slice(block(b), F.lit(1), i)))
    return F.when(F.size(sizes) > 0, F.flatten(F.transform(blocks, within))).otherwise(F.expr("cast(array() as array<int>)"))


def _with_occurrences(df: DataFrame, name: str, form: str, possible: Column, rest: bool = False) -> DataFrame:
    """Add the column ``name``: start, end, value and the text before each match of ``form`` in ``text``.

    With ``rest``, it has only value and gap, all the text since the last match, and _rest what follows the last.
    """
    none = F.expr("cast(array() as array<string>)")
    found = F.coalesce(F.when(possible, F.regexp_extract_all("text", F.lit(form), F.lit(0))), none)
    df = df.withColumn("_found", found)
    df = df.withColumn("_gaps", F.when(F.size("_found") > 0, F.split("text", form, -1)).otherwise(none))
    if rest:
        spans = F.transform("_found", lambda x, i: F.struct(F.get("_gaps", i).alias("gap"), x.alias("value")))
        return df.withColumn(name, spans).withColumn("_rest", F.get("_gaps", F.size("_found"))).drop("_found", "_gaps")
    df = df.withColumn("_sizes", F.zip_with(F.slice("_gaps", 1, F.size("_found")), "_found", lambda g, x: F.length(g) + F.length(x)))
    df = df.withColumn("_before", _running_sums(F.col("_sizes")))
    one = lambda x, i: F.struct(
        (F.get("_before", i) + F.length(F.get("_gaps", i))).alias("start"), (F.get("_before", i) + F.get("_sizes", i)).alias("end"),
        x.alias("value"), F.right(F.get("_gaps", i), F.lit(CONTEXT)).alias("context"),
    )
    return df.withColumn(name, F.transform("_found", one)).drop("_found", "_gaps", "_sizes", "_before")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _scan(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The spans of known form of each row, and those that patterns add for (doc_id, _text), if any."""
    key = ["doc_id", "_text"]
    found = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.coalesce("text", F.lit("")).alias("text"))
    for kind in KINDS:
        found = _with_occurrences(found, kind, FORMS[kind], _possible(kind))
        found = found.withColumn(kind, F.filter(kind, lambda x: _valid(kind, x["value"])))
    found = _with_occurrences(found, "other", IDENTIFIER, F.lit(True))
    labelled = lambda name, k: F.transform(name, lambda x: F.struct(x["start"], F.lit(k).alias("order"), F.lit(name).alias("kind"), x["end"], x["value"], x["context"]))
    base = F.array_sort(F.concat(*[labelled(kind, k) for k, kind in enumerate(KINDS)]))
    found = found.select(*key, base.alias("base"), F.col("other"))
    found = cut_lineage(found.withColumn("other", F.filter(F.transform("other", _before_base), lambda x: x["value"] != "")))
    seeds = found.select(F.explode("base").alias("x")).select("x.kind", *_node("x"))
    others = found.select(*key, F.explode("other").alias("x")).select(*key, "x.start", "x.end", "x.value", *_node("x"))
    patterns = _confident_patterns(seeds, others.select("pattern", "instance"))
    new = others.join(patterns, "pattern").withColumn("order", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1)
    new = new.groupBy(*key).agg(F.collect_set(F.struct("start", "order", "kind", "end", "value")).alias("new"))
    return found, new.withColumnsRenamed({"doc_id": "_id", "_text": "_hash"})


def _before_base(x: Column) -> Column:
    """The identifier ``x`` as far as it stands before all spans of ``base`` that it meets; '' if nothing is left.

    A group of digits may be followed by an address or a card that has a span of its own.
    """
    meets = F.filter("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    head = F.left(x["value"], F.array_min(F.transform(meets, lambda b: b["start"])) - x["start"])
    value = F.regexp_extract(head, IDENTIFIER, 0)
    start = x["start"] + F.instr(head, value) - 1
    cut = F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), x["context"].alias("context"))
    return F.when(F.size(meets) > 0, cut).otherwise(x)


def _possible(kind: str) -> Column:
    """A quick test that spares texts without the kind's mark the full search."""
    mark = {"email": "@", "ip": ".", "phone": "+"}.get(kind)
    return F.col("text").contains(mark) if mark else F.lit(True)


def _of_row(new: DataFrame, doc_id: Column, text_hash: Column) -> Column:
    return new["_id"].eqNullSafe(doc_id) & (new["_hash"] == text_hash)


def find_private_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs(doc_id, text)``.

    Both are arrays of (start, order, kind, end), sorted: places in code points, ends exclusive, and the
    kind's place in KINDS. ``base`` has what the known forms find, without overlaps within a kind; ``spans``
    also has what patterns find outside of it. Null and empty texts have none. Other columns are ignored.
    """
    found, new = _scan(docs)
    plain = lambda spans: F.transform(spans, lambda x: F.struct(x["start"], x["order"], x["kind"], x["end"]))
    both = found.withColumn("base", plain("base")).join(new, _of_row(new, F.col("doc_id"), F.col("_text")), "left")
    added = F.coalesce(plain("new"), F.slice("base", 1, 0))
    return both.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind in brackets, as in "[email]".

    Identifiers that patterns have found are masked where they were found, then the known forms in the order of KINDS.
    Rows and all other columns stay as they are, null texts too.
    """
    _, new = _scan(docs)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    masked = rows.join(new, _of_row(new, rows["doc_id"], F.xxhash64(rows["text"])), "left").select("_row", "text", "new")
    masked = _with_occurrences(masked, "_spans", IDENTIFIER, F.col("new").isNotNull(), rest=True)
    before = _running_sums(F.transform("_spans", lambda x: F.length(x["gap"]) + F.length(x["value"])))
    masked = _replaced(masked.withColumn("_before", before), _with_new_masked).drop("_before", "new")
    for kind in KINDS:
        masked = _with_occurrences(masked, "_spans", FORMS[kind], _possible(kind), rest=True)
        masked = _replaced(masked, lambda x, _: F.when(_valid(kind, x["value"]), F.lit(f"[{kind}]")).otherwise(x["value"]))
    return masked.select(*[F.col("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns])


def _replaced(df: DataFrame, value: Callable[[Column, Column], Column]) -> DataFrame:
    """``text`` with ``value(span, number)`` in place of each of its ``_spans``."""
    pieces = F.transform("_spans", lambda x, i: F.concat(x["gap"], value(x, i)))
    text = F.when(F.size("_spans") > 0, F.concat(F.array_join(pieces, ""), "_rest")).otherwise(F.col("text"))
    return df.withColumn("text", text).drop("_spans", "_rest")


def _with_new_masked(x: Column, i: Column) -> Column:
    """An identifier, in which the part that stands among the ``new`` ones is masked."""
    start = F.get("_before", i) + F.length(x["gap"])
    own = F.get(F.filter("new", lambda n: (n["start"] >= start) & (n["end"] <= start + F.length(x["value"]))), F.lit(0))
    rest = F.substring(x["value"], own["end"] - start + 1, F.length(x["value"]))
    hidden = F.concat(F.left(x["value"], own["start"] - start), F.lit("["), own["kind"], F.lit("]"), rest)
    return F.coalesce(hidden, x["value"])


def _node(x: str) -> list[Column]:
    """The pattern that introduces an identifier, '' if there are no two words, and the identifier's hash."""
    words = F.regexp_extract(F.lower(f"{x}.context"), r"(?:^|\s)(\S*\p{L}\S*\s+\S*\p{L}\S*)[\s\"'(]*$", 1)
    return [F.regexp_replace(words, r"\s+", " ").alias("pattern"), F.xxhash64(f"{x}.value").alias("instance")]


def _confident_patterns(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """(pattern, kind) of the patterns that introduce one kind nearly always."""
    known = cut_lineage(seeds.where("pattern != ''").distinct())
    # A pattern without enough seeds of its kind never becomes confident, so the graph is cut to the others.
    kinds = known.groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    unknown = others.where("pattern != ''").distinct().join(kinds.select("pattern", "kind"), "pattern")
    unknown = cut_lineage(unknown)
    sizes = known.select("pattern", "instance").distinct().groupBy("pattern").agg(F.count("*").alias("known"))
    sizes = sizes.join(unknown.groupBy("pattern").agg(F.countDistinct("instance").alias("unknown")), "pattern", "left")
    graph = cut_lineage(kinds.join(sizes, "pattern").fillna(0, ["unknown"]))
    share = lambda gained: (F.col("seeds") + gained) / (F.col("known") + F.col("unknown") + 1)
    scores = graph.select("pattern", "kind", share(F.lit(0)).alias("score"))
    for _ in range(ROUNDS):
        instances = unknown.join(scores, ["pattern", "kind"]).groupBy("instance", "kind").agg(F.max("score").alias("score"))
        gained = unknown.join(instances, ["instance", "kind"]).groupBy("pattern", "kind").agg(F.sum("score").alias("gained"))
        scores = cut_lineage(graph.join(gained, ["pattern", "kind"], "left").select("pattern", "kind", share(F.coalesce("gained", F.lit(0))).alias("score")))
    best = scores.groupBy("pattern").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.where(F.col("best.score") >= CONFIDENT).select("pattern", "best.kind")

