"""How much the sources of a corpus differ in their words, language by language.

A first pass counts in how many documents of its language each term occurs; terms with enough documents are kept.
These are dealt into shards, and a minimal perfect hash function gives every term of a shard a slot of its own. A
hash function answers for unknown words too, so each slot also stores its term, and only an equal one counts. The
functions are broadcast in bundles of bounded size. A second pass counts all words again, into arrays that have one
cell for each slot of a group, where a group is one source in one language. Shares and differences are integers
throughout, so the results are exact and don't depend on the order of the rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railmine.llm.shingles import mix
from railmine.session import cut_lineage, new_stage_path

#: Documents of its language that a term must occur in, and terms listed for each group.
LEAST_DOCS, TOP_TERMS = 10, 10
#: Most terms of a shard, most cells (terms by sources) that one task compares, and about how many terms are broadcast at once.
SHARD_TERMS, CELLS, BUNDLE_TERMS = 1 << 14, 1 << 22, 2_000_000
#: Languages that are broadcast at most, with three numbers each.
BROADCAST_LANGS = 100_000
#: Shares are whole numbers of this part.
SCALE_DIGITS = 9

#: Letters of ASCII, after A-Z have become a-z, and all characters beyond ASCII.
_TERM, _GAP = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[^a-z\x80-\xff]")
_CHUNK = 1 << 20
#: Entries of a dictionary, or cells of all arrays, after which a task hands on what it has counted.
_MOST_COUNTED = 1 << 20


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    data, at = text.encode("utf-8", "surrogatepass").lower(), 0
    while at < len(data):
        gap = _GAP.search(data, at + _CHUNK) if len(data) > at + _CHUNK else None
        end = gap.start() if gap else len(data)
        yield _TERM.findall(data, at, end)
        at = end


@dataclass
class PerfectHash:
    """Slots 0 to n-1 for n terms.

    Every level is a row of bits. A term takes the bit that its hash falls on, if no other term falls there;
    the rest try the next, smaller level. A slot is the number of bits set before it. Terms that no level tells
    apart, since their hashes are equal, come last.
    """

    bits: np.ndarray
    sizes: list[int]
    terms: list[bytes]

    def __post_init__(self):
        self.before = None

    @classmethod
    def build(cls, terms: list[bytes]) -> PerfectHash:
        hashes = hash_terms(terms)
        rest, levels, order = np.arange(len(terms)), [], []
        while len(rest) and len(levels) < 40:
            size = 2 * len(rest) + 1
            places = _places(hashes[rest], len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            mine = alone[places]
            order.append(rest[mine][np.argsort(places[mine])])
            rest = rest[~mine]
        order = np.concatenate([*order, rest]) if len(terms) else rest
        return cls(np.concatenate([np.zeros(0, bool), *levels]), [len(x) for x in levels], [terms[i] for i in order])

    def slots(self, terms: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """The slot of each term, -1 for unknown ones."""
        if self.before is None:
            self.before = np.cumsum(self.bits) - self.bits
            self.last = {t: i for i, t in enumerate(self.terms[int(self.bits.sum()) :], int(self.bits.sum()))}
        slots, open_, offset = np.full(len(terms), -1), np.arange(len(terms)), 0
        for level, size in enumerate(self.sizes):
            places = offset + _places(hashes[open_], level, size)
            hit = self.bits[places]
            slots[open_[hit]] = self.before[places[hit]]
            open_, offset = open_[~hit], offset + size
        known = np.fromiter((s >= 0 and self.terms[s] == t for s, t in zip(slots.tolist(), terms)), bool, len(terms))
        slots[~known] = [self.last.get(terms[i], -1) for i in np.flatnonzero(~known)] if self.last else -1
        return slots


def hash_terms(terms: Iterable[bytes]) -> np.ndarray:
    """The same hashes as Spark's xxhash64 gives for strings, without a sign."""
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64)


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes, level + 1) % np.uint64(size)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language each term occurs."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, terms in counts.items():
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "docs"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            counts[lang.as_py()].update({t for part in terms_of(text.as_py()) for t in part})
        if sum(map(len, counts.values())) > _MOST_COUNTED:
            yield from counted()
    yield from counted()


def _perfect_hashes(key: tuple, table: pa.Table) -> pa.Table:
    built = PerfectHash.build([t.encode() for t in table.column("term").to_pylist()])
    return pa.table({
        "lang": [key[0].as_py()], "shard": pa.array([key[1].as_py()], pa.int64()), "bits": [np.packbits(built.bits).tobytes()],
        "sizes": pa.array([built.sizes], pa.list_(pa.int64())), "terms": pa.array([built.terms], pa.list_(pa.binary())),
    })


def _recount(texts: DataFrame, shards: DataFrame, langs: DataFrame, path: str) -> None:
    """Write (lang, source, shard, slot, n): how often each task found each term of ``shards`` in each group."""
    hashes: dict[str, tuple[int, dict[int, PerfectHash]]] = {}
    for lang, of, shard, bits, sizes, terms in shards.join(langs, "lang").select("lang", "shards", "shard", "bits", "sizes", "terms").collect():
        unpacked = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool)
        hashes.setdefault(lang, (of, {}))[1][shard] = PerfectHash(unpacked, sizes, [bytes(t) for t in terms])
    known = texts.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple[str, str], Counter] = defaultdict(Counter)
        cells: dict[tuple[str, str, int], np.ndarray] = {}

        def add() -> None:
            for (lang, source), counts in words.items():
                of, by_shard = known.value[lang]
                terms, n, hashed = list(counts), np.fromiter(counts.values(), np.int64), hash_terms(counts)
                places = hashed.astype(np.int64) % of
                for shard in set(np.unique(places).tolist()) & by_shard.keys():
                    mine = np.flatnonzero(places == shard)
                    slots = by_shard[shard].slots([terms[i] for i in mine], hashed[mine])
                    group = cells.setdefault((lang, source, shard), np.zeros(len(by_shard[shard].terms), np.int64))
                    group[slots[slots >= 0]] += n[mine[slots >= 0]]
            words.clear()

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), group in cells.items():
                slots = np.flatnonzero(group)
                columns = [pa.array([x] * len(slots), kind) for x, kind in ((lang, pa.string()), (source, pa.string()), (shard, pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(slots, pa.int64()), pa.array(group[slots])], names=["lang", "source", "shard", "slot", "n"])
            cells.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                if lang in known.value:
                    for part in terms_of(text):
                        words[lang, source].update(part)
            add()
            if sum(map(len, cells.values())) > 8 * _MOST_COUNTED:
                yield from counted()
        yield from counted()

    found = texts.mapInArrow(count, "lang string, source string, shard long, slot long, n long")
    found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")).write.mode("append").parquet(path)
    known.destroy()


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^SCALE_DIGITS * counts / total), three digits at a time so that products stay within 64 bits."""
    share = np.zeros_like(counts)
    for _ in range(SCALE_DIGITS // 3):
        counts = counts * 1000
        share, counts = share * 1000 + counts // total, counts % total
    return share + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(key: tuple, groups: pa.Table, shard: pa.Table) -> pa.Table:
    """Sums over one shard's terms for each pair of a language's sources, and the terms that each source has most of."""
    terms = shard.column("terms")[0].as_py() if shard.num_rows else []
    sources, kept = groups.column("source").to_pylist(), groups.column("kept")[0].as_py()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    for row, found in zip(counts, groups.column("cells")):
        if found.is_valid and len(found):
            row[found.values.field("slot").to_numpy()] = found.values.field("n").to_numpy()
    totals = np.array(groups.column("total").to_pylist(), np.int64)[:, None] + 2 * kept
    p = _shares(counts + 2, np.maximum(totals, 1))
    q = _shares(counts.sum(axis=0) + 2, np.maximum(groups.column("lang_total")[0].as_py() + 2 * kept, 1))
    rows = []
    for i, source in enumerate(sources):
        sums = _difference(p[i], p).sum(axis=1).tolist()
        rows += [(source, "pair", other, value) for j, (other, value) in enumerate(zip(sources, sums)) if j != i]
        more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        values = _difference(p[i, more], q[more])
        best = np.sort(values)[::-1][:TOP_TERMS][-1:]
        most = [(-v, terms[t]) for v, t in zip(values.tolist(), more.tolist()) if v >= best[0]]
        rows += [(source, "term", term.decode(), -v) for v, term in sorted(most)[:TOP_TERMS]]
    columns = list(zip(*rows)) or [()] * 4
    names = ("source", "part", "item", "value")
    arrays = {name: pa.array(c, pa.int64() if name == "value" else pa.string()) for name, c in zip(names, columns)}
    return pa.table({"lang": pa.array([key[0].as_py()] * len(rows), pa.string())} | arrays)


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source in each language of ``docs(text, lang, source)``.

    With part "pair", item is another source of the language and value their distance over all kept terms. With part
    "term", item is one of the TOP_TERMS terms that the source has most in excess of its language. A term's share is
    1 + floor(10^9 * (count + 2) / (N + 2 V)) for V kept terms with N occurrences; shares p and q differ by
    floor((p - q)^2 / (p + q)). Nulls count as empty texts. Every row is a document, repeated ones too. Groups without
    terms take part; a language without kept terms has distances of 0. Other columns are ignored.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    kept = cut_lineage(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS).select("lang", "term"))
    groups = cut_lineage(texts.select("lang", "source").distinct())

    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    sizes = sizes.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").fillna(0, ["kept"])
    most = F.greatest(F.least(F.lit(SHARD_TERMS), F.floor(F.lit(CELLS) / F.col("sources"))), F.lit(1))
    langs = cut_lineage(sizes.withColumn("shards", F.floor(F.col("kept") / most) + 1).select("lang", "kept", "shards"))
    # A language may have half of all terms, so they aren't dealt out by language.
    small = F.broadcast if langs.count() <= BROADCAST_LANGS else lambda df: df

    dealt = kept.join(small(langs), "lang").select("lang", "term", F.pmod(F.xxhash64("term"), "shards").alias("shard"))
    shards = dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInArrow(_perfect_hashes, "lang string, shard long, bits binary, sizes array<long>, terms array<binary>")
    shards = cut_lineage(shards)
    bundles = (langs.agg(F.sum("kept")).first()[0] or 0) // BUNDLE_TERMS + 1
    path = new_stage_path(docs.sparkSession, "term_counts")
    for k in range(bundles):
        _recount(texts, shards.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(bundles)) == k), langs, path)
    cells = docs.sparkSession.read.schema("lang string, source string, shard long, slot long, n long").parquet(path)

    rows = cells.groupBy("lang", "source", "shard").agg(F.collect_list(F.struct("slot", "n")).alias("cells"), F.sum("n").alias("part"))
    rows = cut_lineage(rows)
    totals = groups.join(rows.groupBy("lang", "source").agg(F.sum("part").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    langs = langs.join(totals.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
    every = totals.join(small(langs), "lang").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    every = every.join(rows.drop("part"), ["lang", "source", "shard"], "left")
    compared = every.groupBy("lang", "shard").cogroup(shards.select("lang", "shard", "terms").groupBy("lang", "shard")).applyInArrow(
        _compare, "lang string, source string, part string, item string, value long"
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
