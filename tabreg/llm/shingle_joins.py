"""Documents that share most of their word shingles, by a grouped prefix join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. All sets are put in one order, rare shingles first. Then similar sets
share a shingle among the first few, their prefixes, and only those are joined:

1. Documents with the same prefix and size form a group, which stands in the
   lists of its prefix shingles once.
2. The members of every group are compared with one member of one group in each
   list, the group with fewest rare shingles. In a crowd of near copies that is
   the text they derive from, so most of the crowd falls into one component
   without comparing all of its pairs.
3. What is left are pairs in one list but different components. The sizes and
   the places of a shared shingle bound how much two sets can have in common,
   and pairs of groups that can't reach the threshold are dropped.
4. The other pairs are expanded to the groups' members and verified on texts.

A shingle is frequent when parts of the corpus repeat it. The frequent ones are
kept in a bitmap of fixed size; another shingle that falls on a frequent one's
bit only moves back in the order, which is the same for all sets in any case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.components import connected_components
from tabreg.llm.hashes import mixed, prefix_sums, shingle_hashes, span_hashes
from tabreg.llm.tables import arrow_schema, per_batch, texts, written
from tabreg.session import ship_package
from tabreg.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
FREQUENT_BITS = 1 << 27
LEAST_FREQUENT = 8
_HELD_AT_ONCE = 4_000_000
_BYTES_AT_ONCE = 1 << 18
_SPACES = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def shingle_sets(texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For every text, the sorted hashes of its distinct shingles.

    A-Z count as a-z and words end at ASCII white space. A text of fewer words
    is one shingle, and one without words has none.
    """
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        parts, size = [], 0
        while at < len(texts) and (not parts or size < _BYTES_AT_ONCE):
            parts.append(texts[at].encode("utf-8", "surrogatepass").translate(_SPACES))
            size, at = size + len(parts[-1]), at + 1
        data = np.frombuffer(b" ".join(parts), np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = data != 32
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        words = span_hashes(prefix_sums(data), start, end)
        shingles = shingle_hashes(words, list(range(width)))
        last = np.searchsorted(start, np.cumsum([len(p) + 1 for p in parts])).tolist()
        for a, b in zip([0, *last], last):
            found = shingles[a : b - width + 1] if b - a >= width else shingle_hashes(words[a:b], list(range(b - a))) if b > a else words[:0]
            found = np.sort(found)
            out.append(found[np.concatenate((found[:1] == found[:1], found[1:] != found[:-1]))])
    return out


def _key(shingles: np.ndarray, extra: int = 0) -> int:
    """64 bits that only equal sets share; for a billion different sets, the odds that any two do are 3 %."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles) + (extra << 32)))[0])


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _table(columns: dict, schema: str) -> pa.RecordBatch:
    types = arrow_schema(schema)
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns.values(), types)], schema=types)


_SURVEY = "doc_id long, set long, n long, found array<long>, times array<long>"
_PREFIXES = "group long, set long, n int, last long, prefix array<long>"


def _surveyed(docs: DataFrame) -> DataFrame:
    """(doc_id, set, n) of every document, and rows without a set that list the shingles which a part of the corpus repeats."""

    def run(batches):
        held, size = [], 0

        def repeated():
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *held]))
            first = np.flatnonzero(np.concatenate((found[:1] == found[:1], found[1:] != found[:-1])))
            times = np.diff(np.append(first, len(found)))
            many = times > 1
            return _table({"doc_id": [None], "set": [None], "n": [None], "found": [found[first[many]].view(np.int64)], "times": [times[many]]}, _SURVEY)

        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist())
            none = [None] * len(sets)
            yield _table({"doc_id": batch.column("doc_id"), "set": [_signed(_key(s)) for s in sets], "n": [len(s) for s in sets], "found": none, "times": none}, _SURVEY)
            held += sets
            size += sum(map(len, sets))
            if size > _HELD_AT_ONCE:
                yield repeated()
                held, size = [], 0
        yield repeated()

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, _SURVEY)


def _frequent(survey: DataFrame) -> np.ndarray:
    """A bitmap of the frequent shingles, by the low bits of their hashes."""
    counts = survey.where("set is null").select(F.explode(F.arrays_zip("found", "times")).alias("s")).groupBy("s.found").agg(F.sum("s.times").alias("times"))
    # Spark numbers the buckets of a bitmap from 1, and a bucket holds 32,768 bits.
    bit = counts.where(F.col("times") >= LEAST_FREQUENT).select((F.col("found").bitwiseAND(F.lit(FREQUENT_BITS - 1)) + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(FREQUENT_BITS // 8, np.uint8)
    for row in parts.collect():
        out[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def _prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(group, set, n, last, prefix) of every set, once per task.

    Group numbers grow with the number of rare shingles in the prefix, and
    `last` with the place of its last shingle in the order of all shingles.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        bits, seen = bitmap.value, set()
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text").to_pylist()):
                key, n = _signed(_key(s)), len(s)
                if not n or key in seen:
                    continue
                seen.add(key)
                low = s & np.uint64(FREQUENT_BITS - 1)
                common = (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                length = n + 1 - -(-PERCENT * n // 100)
                rare = s[~common][:length]
                prefix = np.concatenate([rare, s[common][: length - len(rare)]])
                last = int(len(rare) < length) << 62 | int(prefix[-1]) >> 2
                rows.append((min(len(rare).bit_length(), 15) << 59 | _key(prefix, n) >> 5, key, n, last, prefix.view(np.int64)))
            yield _table(dict(enumerate(list(zip(*rows)) or [()] * 5)), _PREFIXES)

    return docs.mapInArrow(run, _PREFIXES)


def _similar(pairs: DataFrame, docs: DataFrame, survey: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that reach the threshold, judged on one text of each set."""
    pairs = written(pairs.distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    named = survey.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set")
    sample = written(docs.join(named, "doc_id").select("set", "text"), "texts")
    first = pairs.join(sample.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(sample.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")

    def step(batch):
        a, b = (batch.column(c).to_pylist() for c in "ab")
        place = {key: i for i, key in enumerate(b)}
        texts = batch.column("text_b").to_pylist()
        other = dict(zip(place, shingle_sets([texts[i] for i in place.values()])))
        found = []
        for i, (x, text) in enumerate(zip(a, shingle_sets(batch.column("text_a").to_pylist()))):
            y = other[b[i]]
            # Documents that share an id may have brought in another text.
            if len(text) and len(y) and (_signed(_key(text)), _signed(_key(y))) == (x, b[i]):
                common = int((y[np.minimum(np.searchsorted(y, text), len(y) - 1)] == text).sum())
                if 100 * common >= PERCENT * (len(text) + len(y) - common):
                    found.append(i)
        yield {"a": [a[i] for i in found], "b": [b[i] for i in found]}

    return written(per_batch(both, step, "a long, b long"), "links")


def _can_reach(a: str, b: str) -> Column:
    """Can list entries `a` and `b` belong to similar sets?

    If theirs is the first shingle that two sets share, no more than the
    smaller `left` can be in common.
    """
    n, other = F.col(f"{a}.n"), F.col(f"{b}.n")
    common = F.least(f"{a}.left", f"{b}.left", n, other)
    return (100 + PERCENT) * common >= PERCENT * (n + other)


def _close_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs of groups (x, y) whose prefixes have enough in common.

    What the prefix that ends first shares with the other set, it shares with
    the other prefix. So no more can be in common than that and its own rest.
    """
    for side in "xy":
        part = groups.select(F.col("group").alias(side), F.struct("n", "last", "prefix").alias(f"{side}_group"))
        pairs = pairs.join(part, side)
    x, y = F.col("x_group"), F.col("y_group")
    shared = F.size(F.array_intersect(x["prefix"], y["prefix"]))
    rest_x, rest_y = x["n"] - F.size(x["prefix"]), y["n"] - F.size(y["prefix"])
    rest = F.when(x["last"] < y["last"], rest_x).when(x["last"] > y["last"], rest_y).otherwise(F.greatest(rest_x, rest_y))
    return pairs.where((100 + PERCENT) * (shared + rest) >= PERCENT * (x["n"] + y["n"])).drop("x_group", "y_group")


def _size_step(n: Column) -> Column:
    """Sizes in steps of about 3 %."""
    return F.floor(F.log(n.cast("double")) * float(1 / np.log(1.03))).cast("int")


def _cross_pairs(lists: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets in one list and different components that can still reach the threshold.

    `members` tells the component of every set in a group. Within a list only
    what is outside one of its components, that of its first group, needs
    partners. The smaller set of a pair is looked up by its size.
    """
    rows = lists.join(members.select("group", "component").distinct(), "group")
    several = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("group", "component")).alias("first")).where("low <> high")
    rows = written(rows.join(several.select("shingle", F.col("first.component").alias("main")), "shingle").select(
        "shingle", "group", "n", "left", "component", (F.col("component") != F.col("main")).alias("outside")
    ), "open-lists")
    entry = F.struct("group", "n", "component", "left", "outside")
    smaller = rows.where((100 + PERCENT) * F.col("left") >= 2 * PERCENT * F.col("n")).select("shingle", _size_step(F.col("n")).alias("size"), entry.alias("s"))
    least = F.ceil(F.col("n") * PERCENT / 100).cast("int")
    most = F.least(F.col("n"), F.floor((100 + PERCENT) * F.col("left") / PERCENT).cast("int") - F.col("n"))
    larger = rows.where(most >= least).select("shingle", F.explode(F.sequence(_size_step(least), _size_step(most))).alias("size"), entry.alias("l"))
    fits = (F.col("s.component") != F.col("l.component")) & (F.col("s.n") <= F.col("l.n")) & _can_reach("s", "l")
    on = ["shingle", "size"]
    pairs = smaller.where("s.outside").join(larger, on).where(fits).union(smaller.where("not s.outside").join(larger.where("l.outside"), on).where(fits))
    near = _close_groups(written(pairs.select(F.col("s.group").alias("x"), F.col("l.group").alias("y"), F.col("s.component").alias("cx"), F.col("l.component").alias("cy")).distinct(), "group-pairs"), groups)

    def side(group: str, component: str, new: str) -> DataFrame:
        return members.select(F.col("group").alias(group), F.col("component").alias(component), F.col("set").alias(new))

    found = near.join(side("x", "cx", "s"), ["x", "cx"]).join(side("y", "cy", "l"), ["y", "cy"])
    return found.select(F.least("s", "l").alias("a"), F.greatest("s", "l").alias("b"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    `component_id` is the smallest doc_id that can be reached over links. Only
    `doc_id` and `text` are read. A null text is empty; a document without words
    is linked with nothing, so its component is its own id. Rows that share an
    id count as separate documents, but of different texts under one id only
    those that another id has too are sure to be linked. Rows without an id
    are linked with nothing and have no component.
    """
    docs = texts(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    survey = written(_surveyed(docs), "survey")
    sets = survey.where("set is not null")
    named = docs.where("doc_id is not null")
    prefixes = written(_prefixes(named, _frequent(survey)), "prefixes")
    members = prefixes.select("group", "set").distinct()
    groups = written(prefixes.groupBy("group").agg(
        F.first("n").alias("n"), F.first("last").alias("last"), F.first("prefix").alias("prefix"), F.min("set").alias("head"), (F.min("set") != F.max("set")).alias("several")
    ), "groups")
    entries = groups.select("group", "n", "several", F.posexplode("prefix").alias("place", "shingle")).withColumn("left", F.col("n") - F.col("place")).drop("place")
    shared = entries.groupBy("shingle").agg(F.min("group").alias("chosen"), F.max("group").alias("other"), F.bool_or("several").alias("several"))
    lists = written(entries.drop("several").join(shared.where("chosen <> other or several").select("shingle", "chosen"), "shingle"), "lists")

    heads = groups.select(F.col("group").alias("chosen"), F.col("head").alias("b"))
    same_list = (F.col("l.shingle") == F.col("c.shingle")) & (F.col("l.chosen") == F.col("c.group"))
    compared = lists.alias("l").join(lists.alias("c"), same_list & _can_reach("l", "c")).select(F.col("l.group").alias("x"), F.col("l.chosen").alias("y")).distinct()
    compared = _close_groups(compared, groups).select(F.col("x").alias("group"), F.col("y").alias("chosen"))
    first = members.select("group", F.col("set").alias("a")).join(compared, "group").join(heads, "chosen").select("a", "b")
    inside = members.select(F.col("group").alias("chosen"), F.col("set").alias("a")).join(heads, "chosen").select("a", "b")
    first = first.union(inside).where("a <> b")
    links = _similar(first, named, sets)
    component = connected_components(links)
    placed = written(members.join(component, members.set == component.node, "left").select("group", "set", F.coalesce("component", "set").alias("component")), "members")
    more = _similar(_cross_pairs(lists, placed, groups), named, sets)

    component = connected_components(links.union(more))
    classes = sets.where("n > 0 and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("least"))
    classes = written(classes.join(component, classes.set == component.node, "left").select("set", "least", F.coalesce("component", "set").alias("component")), "classes")
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    found = classes.select("set", "component").join(least, "component").select("set", "component_id")
    result = sets.join(found, "set", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNull(), None).when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_corpus_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85 % of their shingles in common."""
    return similar_documents(read_table(spark, folder, "documents"))
