"""Near duplicates by an exact Jaccard join on word n-grams.

Texts with equal n-gram sets form a class, and classes are joined.  Two similar sets must share a
token among the first few in any common order, so each class is indexed by such a prefix only.
Tokens are ordered rare before frequent.  A class with enough rare tokens is indexed by those alone.
One made mostly of frequent tokens gets a longer prefix, and its frequent tokens are indexed in
pairs: they are dealt into small groups, and of a group at most one token can go unpaired.

Classes that share an index entry are candidates.  First each is verified against one leader of the
entry, which connects large groups of copies with few comparisons.  Then candidates that are still
apart are compared in tiles of bounded size, where length and a bitmap of the set rule out most
pairs.  Of the rest a tile first proposes only as many, the closest ones, as would connect its members.
Where some of those prove wrong, the next rounds propose more, until no pair that could connect anything
is left.  So no link between two texts is lost: what isn't compared is already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.text import WHITE_SPACE, read_table, row_key
from reelstar.session import run_dir, ship_package

WORDS = 5
#: Least similarity, in hundredths.
SIMILARITY = 80
#: A token is frequent if blocks of BLOCK_TOKENS tokens that hold it in 3 classes or more add up to so many.
FREQUENT = 48
MOST_FREQUENT = 1 << 20
BLOCK_TOKENS = 2_000_000
#: Members of one index entry that are compared at a time, and least and most bits of a set's bitmap.
TILE, BITMAP = 2_048, (512, 1 << 16)
#: Numbers of 64 bits in a filter that is sent to every executor; a fuller one only lets more rows through.
FILTER_SLOTS = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX
    return x ^ x >> np.uint64(29)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with fewer than
    ``words`` words is one n-gram; one without words has none.
    """
    split = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, split), np.uint64, len(split))
    size = min(words, len(split))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    grams = np.full(last, size, np.uint64)
    for i in range(size):
        grams = _mix(grams * _MIX + hashes[i:last + i])
    return np.unique(grams)


def _class(tokens: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(tokens.tobytes()) - (1 << 63)


def index_keys(tokens: np.ndarray, frequent: np.ndarray, similarity: int = SIMILARITY) -> tuple[np.ndarray, int]:
    """Index entries of a set, and how many of them are single tokens: they come first, in order.

    Two sets that are similar enough have an entry in common.
    """
    missing = len(tokens) * (100 - similarity) // 100
    at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
    common = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
    rare, common = tokens[~common], tokens[common]
    if len(rare) > missing:
        return rare[:missing + 1], missing + 1
    keys = [rare]
    # Sets of similar size agree on at least one of these powers, and so on how tokens are grouped.
    for power in {len(tokens).bit_length(), (len(tokens) * 100 // similarity).bit_length()}:
        group = _mix(common) % np.uint64(max(1, (1 << power >> 1) // 8))
        order = np.argsort(group, kind="stable")
        first = np.empty(len(common), bool)
        first[order] = np.r_[True, group[order][1:] != group[order][:-1]][:len(common)]
        enough = np.searchsorted(np.cumsum(~first), missing + 1 - len(rare)) + 1
        order = np.argsort(group[:enough], kind="stable")
        token, group = common[:enough][order], group[:enough][order]
        for apart in range(1, len(token)):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            keys.append(_mix(_mix(token[:-apart][same]) + token[apart:][same] + np.uint64(power)))
    return np.concatenate(keys), len(rare)


def bitmap(tokens: np.ndarray) -> bytes:
    """A bit for each hash class, set if it holds an odd number of tokens; two to four bits a token."""
    size = min(max(1 << (2 * len(tokens)).bit_length(), BITMAP[0]), BITMAP[1])
    return np.packbits(np.bincount((tokens % np.uint64(size)).astype(np.int64), minlength=size) & 1 == 1).tobytes()


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has with fewer hash classes."""
    while len(bits) > words:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _possible(n, m, apart, similarity: int):
    """Whether sets of ``n`` and ``m`` tokens that differ in ``apart`` or more can be similar enough."""
    return 100 * (n + m - apart) >= similarity * (n + m + apart)


def _may_link(similarity: int) -> Callable:
    """Pairs (a, b) that length and bitmaps allow."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b"))):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                words = min(len(x), len(y))
                keep.append(_possible(n, m, int(np.bitwise_count(_fold(x, words) ^ _fold(y, words)).sum()), similarity))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _signed(tokens: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(tokens).view(np.int64))


def _scan(text: str, key: str, words: int) -> Callable:
    """Rows of (doc, row, class, n, bits) for each document, and of (token, count) for tokens that a block holds often.

    Only the first row of a class in a block has its bitmap.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        seen: dict[int, np.ndarray] = {}
        held = 0

        def often() -> pa.RecordBatch:
            token, count = np.unique(np.concatenate([*seen.values(), np.empty(0, np.uint64)]), return_counts=True)
            token, count = token[count > 2], count[count > 2]
            seen.clear()
            none = pa.nulls(len(token), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, none, pa.array(count.astype(np.int64)), pa.nulls(len(token), pa.binary()), _signed(token)], names=names)

        names = ["doc", "__row", "__row2", "class", "n", "bits", "token"]
        for batch in batches:
            classes, sizes, bits = [], [], []
            for value in batch.column(text):
                tokens = shingles(value.as_py(), words)
                classes.append(_class(tokens) if len(tokens) else None)
                sizes.append(len(tokens))
                first = len(tokens) > 0 and classes[-1] not in seen
                bits.append(bitmap(tokens) if first else None)
                if first:
                    seen[classes[-1]] = tokens
                    held += len(tokens)
                if held > BLOCK_TOKENS:
                    yield often()
                    held = 0
            yield pa.RecordBatch.from_arrays([*map(batch.column, (key, "__row", "__row2")), pa.array(classes, pa.int64()),
                                              pa.array(sizes, pa.int64()), pa.array(bits, pa.binary()), pa.nulls(len(sizes), pa.int64())], names=names)
        yield often()

    return run


def _index(text: str, words: int, similarity: int, frequent) -> Callable:
    """Rows of (entry, class, n, place), once for each class of a task.

    ``place`` counts the tokens before a single token; it is 0 for pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        seen: set[int] = set()
        for batch in batches:
            entries, rows = [np.empty(0, np.uint64)], [np.empty((3, 0), np.int64)]
            for value in batch.column(text):
                tokens = shingles(value.as_py(), words)
                if len(tokens) and (name := _class(tokens)) not in seen:
                    seen.add(name)
                    keys, singles = index_keys(tokens, frequent.value, similarity)
                    place = np.arange(len(keys))
                    entries.append(keys)
                    rows.append(np.stack([np.full(len(keys), name), np.full(len(keys), len(tokens)), np.where(place < singles, place, 0)]))
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate(entries)), *map(pa.array, np.concatenate(rows, axis=1))],
                                             names=["entry", "class", "n", "place"])

    return run


def _sets(text: str, words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            sets = [shingles(value.as_py(), words) for value in batch.column(text)]
            names = [_class(tokens) for tokens in sets]
            ends = np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, _signed(np.concatenate([np.empty(0, np.uint64), *sets])))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(map(len, sets), pa.int64()), tokens],
                                             names=["class", "n", "tokens"])

    return run


def _connecting(part: np.ndarray, i: np.ndarray, j: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The closest pairs that would connect all members that pairs (i, j) can connect.

    Every component takes its closest pair to another one, then the grown components do.
    """
    chosen, open_pairs = [], np.argsort(apart, kind="stable")
    while True:
        open_pairs = open_pairs[part[i[open_pairs]] != part[j[open_pairs]]]
        if not len(open_pairs):
            return np.array(chosen, np.int64)
        ends = np.stack([part[i[open_pairs]], part[j[open_pairs]]], axis=1)
        _, first = np.unique(ends.ravel(), return_index=True)
        joined = np.arange(len(part))  # components are numbered below the number of members

        def root(x: int) -> int:
            while joined[x] != x:
                joined[x] = joined[joined[x]]
                x = joined[x]
            return x

        for at in np.unique(first // 2).tolist():
            x, y = map(root, ends[at].tolist())
            if x != y:
                joined[max(x, y)] = min(x, y)
                chosen.append(open_pairs[at])
        while (joined[joined] != joined).any():
            joined = joined[joined]
        part = joined[part]


def _first_of_each(part: np.ndarray, i: np.ndarray, j: np.ndarray, apart: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` closest pairs between any two components."""
    low, high = np.minimum(part[i], part[j]), np.maximum(part[i], part[j])
    order = np.lexsort((apart, low * len(part) + high))
    between = (low * len(part) + high)[order]
    start = np.append(True, between[1:] != between[:-1])
    return order[np.arange(len(order)) - np.maximum.accumulate(np.where(start, np.arange(len(order)), 0)) < most]


def _tile_pairs(similarity: int, turn: int) -> Callable:
    """Pairs (entry, a, b) of different components that length and bitmap allow to be similar, few but the closest.

    The first ``turn``, 0, proposes what would connect a tile; later ones a growing number of pairs between
    any two components.  A pair of NULLs tells that the entry has more.  Rows come sorted by tile; a tile has 2 * TILE members at most.
    """
    def pairs(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        name, part, n, side = (tile.column(c).to_numpy() for c in ("class", "component", "n", "side"))
        whole, entry, chunks = (tile.column(c)[0].as_py() for c in ("whole", "entry", "chunks"))
        _, part = np.unique(part, return_inverse=True)
        bits = [np.frombuffer(b, np.uint64) for b in tile.column("bits").to_pylist()]
        words = np.array([len(b) for b in bits])
        found = [np.empty((3, 0), np.int64)]
        for size in np.unique(words):  # sets of similar size have bitmaps of one size or of two in a row
            near = np.flatnonzero((words == size) | (words == 2 * size))
            table = np.stack([_fold(bits[i], size) for i in near])
            for at, i in enumerate(near):
                if words[i] != size:
                    continue
                fits = ((words[near] > size) | (name[near] > name[i])) & (part[near] != part[i]) & (whole | (side[near] != side[i]))
                other = np.flatnonzero(fits & (100 * np.minimum(n[near], n[i]) >= similarity * np.maximum(n[near], n[i])))
                apart = np.bitwise_count(table[other] ^ table[at]).sum(1, dtype=np.int64)
                possible = _possible(n[near[other]], n[i], apart, similarity)
                found.append(np.stack([np.full(possible.sum(), i), near[other[possible]], apart[possible]]))
        i, j, apart = np.concatenate(found, axis=1)
        kept = _first_of_each(part, i, j, apart, 16 ** turn) if turn else _connecting(part, i, j, apart)
        a, b = pa.array(np.minimum(name[i], name[j])[kept]), pa.array(np.maximum(name[i], name[j])[kept])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), entry)), a, b], names=["entry", "a", "b"])
        if turn and len(kept) < len(i) or not turn and chunks > 1:
            yield pa.RecordBatch.from_arrays([pa.array([entry]), *[pa.nulls(1, pa.int64())] * 2], names=["entry", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            tile = rest.column("tile").to_numpy()
            cuts = np.flatnonzero(tile[1:] != tile[:-1]) + 1
            for start, end in zip([0, *cuts[:-1]], cuts):
                yield from pairs(rest.slice(start, end - start).combine_chunks())
            rest = rest.slice(cuts[-1] if len(cuts) else 0)
        if rest is not None and len(rest):
            yield from pairs(rest.combine_chunks())

    return run


class _Stage:
    """Tables of one run, written to a new shared folder and read back."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.count = spark, folder, 0

    def __call__(self, table: DataFrame) -> DataFrame:
        self.count += 1
        table.write.parquet(f"{self.folder}/{self.count}")
        return self.spark.read.parquet(f"{self.folder}/{self.count}")


def connect(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components of ``links`` (a, b): columns node and component, the smallest node of each.

    Every round a node takes the smallest label around it, then that label's own label, so long
    chains halve.  Rounds end when no label changes.
    """
    both = stage(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
                 .select("l.*").where("a <> b").distinct())
    labels = stage(both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("component")))
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("around"))
        nearer = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("was"), F.least("component", "around").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        found = stage(nearer.join(jump, "next", "left").select("node", "was", F.least("next", "jump").alias("component")))
        labels = found.select("node", "component")
        if found.where("was <> component").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", words: int = WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """For each row its key, ``n_shingles`` and ``component_id``.

    Two texts are linked if the Jaccard similarity of their n-gram sets is ``similarity`` hundredths or
    more.  ``component_id`` is the smallest key that links lead to, the row's own included; it is NULL if
    they lead to no row with a key.  Texts without words are linked with nothing.  Rows that repeat a key
    get a row each.  ``folder`` is new and shared by all executors; intermediate tables stay there.  Sets
    are told apart by 64-bit hashes.
    """
    members, component = _components(docs, folder, key, text, words, similarity)
    smallest = component.groupBy("component").agg(F.min("first.doc").alias("component_id"))
    by_class = component.join(smallest, "component").select("class", "component_id")
    return members.join(by_class, "class", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("doc")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", words: int = WORDS,
                            similarity: int = SIMILARITY) -> DataFrame:
    """One row of each group that ``near_duplicates`` links, and all rows without words.

    The row with the smallest key stays; rows with a NULL key come last, and a hash of key and text
    decides between equal keys.
    """
    _, component = _components(docs, folder, key, text, words, similarity)
    first = component.groupBy("component").agg(F.min("first").alias("first")).select("first.__row", "first.__row2")
    keyed = docs.withColumns(_row_names(key, text))
    # Rows that are equal in key and text share their hashes, so one of them is picked.
    kept = keyed.join(first, ["__row", "__row2"], "left_semi").dropDuplicates(["__row", "__row2"])
    wordless = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "") == ""
    return kept.select(docs.columns).unionByName(docs.where(wordless))


def _row_names(key: str, text: str) -> dict[str, Column]:
    return dict(zip(("__row", "__row2"), row_key(key, text)))


def _components(docs: DataFrame, folder: str, key: str, text: str, words: int, similarity: int) -> tuple[DataFrame, DataFrame]:
    """The rows (doc, row, class, n), and for each class its component and first row."""
    spark = docs.sparkSession
    ship_package(spark)
    stage = _Stage(spark, folder)
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"), *row_key(key, text))
    scanned = stage(rows.mapInArrow(_scan("text", "doc", words), "doc long, __row long, __row2 long, class long, n long, bits binary, token long"))
    members = scanned.where("token is null").drop("token", "bits")
    counts = scanned.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    top = counts.orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).select("token").toArrow()["token"].to_numpy()
    frequent = spark.sparkContext.broadcast(np.sort(top.astype(np.int64).view(np.uint64)))  # 8 bytes for each of MOST_FREQUENT

    entries = rows.select("text").mapInArrow(_index("text", words, similarity, frequent), "entry long, class long, n long, place long")
    shared = stage(_shared_entries(entries, similarity))
    names = members.where("class is not null").groupBy("class").agg(
        F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "__row", "__row2")).alias("first"))
    compared = shared.select("class").distinct()
    sets = stage(_maybe_in(scanned.where("bits is not null"), "class", compared).join(compared, "class").groupBy("class").agg(
        F.any_value(F.struct("n", "bits", "__row", "__row2")).alias("set")).select("class", "set.*"))

    def similar(pairs: DataFrame) -> DataFrame:
        return stage(_similar(pairs, sets, rows, words, similarity, stage))

    stars = shared.where("class <> leader").select(F.col("leader").alias("a"), F.col("class").alias("b")).distinct()
    links = similar(stars)
    labels = connect(links, stage)
    own: Column = F.coalesce("component", "class")
    turn, again = 0, shared.where("false")
    while True:
        placed = shared.select("entry", "class").join(labels.withColumnRenamed("node", "class"), "class", "left").select(
            "entry", "class", own.alias("component"))
        if turn:
            placed = placed.join(again, "entry", "left_semi")
        lists = placed.groupBy("entry").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.min("class").alias("least"), F.bit_xor("class").alias("classes"))
        # Texts with a passage in common share many entries: of those with the same classes, told by hashes, one is enough.
        open_lists = stage(lists.where("low <> high and size > 2").groupBy("size", "least", "classes").agg(F.min("entry").alias("entry"))
                           .select("entry", F.ceil(F.col("size") / TILE).alias("chunks")))
        if open_lists.isEmpty():
            break
        found = stage(_tiles(placed, open_lists, sets, turn).mapInArrow(_tile_pairs(similarity, turn), "entry long, a long, b long"))
        closer = similar(found.where("a is not null").select("a", "b").distinct())
        # Lists with more pairs go on; after the first turn also those of which a pair proved wrong.
        again = stage((found.where("a is null") if turn else found.join(closer, ["a", "b"], "left_anti")).select("entry").distinct())
        if not closer.isEmpty():
            links = links.unionByName(closer)
            labels = connect(links, stage)
        turn += 1
    labels = labels.withColumnRenamed("node", "class")

    return members, names.join(labels, "class", "left").select("class", "first", own.alias("component"))


def _tiles(placed: DataFrame, open_lists: DataFrame, sets: DataFrame, turn: int) -> DataFrame:
    """The members of open lists, with their bitmaps, in tiles.

    Long lists are cut into chunks.  The first turn compares within chunks only, so each member moves once;
    later turns compare every two chunks of the few lists that are still open.
    """
    cut = placed.join(open_lists, "entry").withColumn("side", F.pmod(F.hash("class"), F.col("chunks")))
    met = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1) if turn else F.array("side")
    return cut.withColumn("with", F.explode(met)).select(
        F.xxhash64("entry", F.least("side", "with"), F.greatest("side", "with")).alias("tile"), "entry", "chunks", "class", "component",
        F.col("side").cast("long"), (F.col("side") == F.col("with")).alias("whole"),
    ).join(sets.select("class", "n", "bits"), "class").repartition("tile").sortWithinPartitions("tile")


def _shared_entries(entries: DataFrame, similarity: int) -> DataFrame:
    """Entries (entry, class, leader) of classes that share them with one that may be similar.

    In order of size, a class must have a neighbour of similar size.  Where just two classes share a
    token, it is either not the first that they share, or as many tokens as remain after it must do.
    """
    entry, by_size = Window.partitionBy("entry"), Window.partitionBy("entry").orderBy("n", "class")
    near = lambda other: F.coalesce(
        (100 * F.least("n", other["n"]) >= similarity * F.greatest("n", other["n"])) & ((F.col("size") > 2) | (
            (100 + similarity) * F.least(F.col("n") - F.col("place"), other["n"] - other["place"]) >= similarity * (F.col("n") + other["n"]))),
        F.lit(False))
    each = F.struct("n", "place")
    shared = entries.withColumns({"before": F.lag(each).over(by_size), "after": F.lead(each).over(by_size)}).withColumns(
        {"size": F.count("*").over(entry), "low": F.min("class").over(entry), "high": F.max("class").over(entry)})
    kept = shared.where("low <> high").where(near(F.col("before")) | near(F.col("after"))).select("entry", "class").distinct()
    return kept.withColumn("leader", F.min("class").over(entry))


def _maybe_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key``, a hash, may be among the values of ``wanted``, told before anything is shuffled.

    An inner join may follow; Spark would move a semi join ahead of this filter.
    """
    slot = lambda value: F.pmod(F.shiftright(value, 6), F.lit(FILTER_SLOTS))
    bit = lambda value: F.expr(f"shiftleft(1L, int({value} & 63))")
    (value,) = wanted.columns
    held = wanted.groupBy(slot(F.col(value)).alias("__slot")).agg(F.bit_or(bit(value)).alias("__bits"))
    return rows.withColumn("__slot", slot(F.col(key))).join(F.broadcast(held), "__slot").where(  # FILTER_SLOTS rows at most
        F.col("__bits").bitwiseAND(bit(key)) != 0).drop("__slot", "__bits")


def _similar(pairs: DataFrame, sets: DataFrame, rows: DataFrame, words: int, similarity: int,
             stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough.

    Bitmaps rule out most pairs.  Only for the others are texts read again, one for each class, and their tokens compared.
    """
    side = lambda sets, name, *columns: sets.select(F.col("class").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    either = F.explode(F.array("a", "b"))
    sized = pairs.join(side(sets, "a", "n"), "a").join(side(sets, "b", "n"), "b").where(
        100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")).select("a", "b")
    drawn = _maybe_in(sets, "class", pairs.select(either.alias("name")))
    possible = stage(sized.join(side(drawn, "b", "n", "bits"), "b").join(side(drawn, "a", "n", "bits"), "a").mapInArrow(
        _may_link(similarity), "a long, b long"))
    needed = sets.join(possible.select(either.alias("class")), "class", "left_semi").select("__row", "__row2")
    texts = _maybe_in(rows, "__row", needed.select("__row")).join(needed, ["__row", "__row2"]).groupBy(
        "__row", "__row2").agg(F.any_value("text").alias("text"))  # one of equal rows
    tokens = stage(texts.select("text").mapInArrow(_sets("text", words), "class long, n long, tokens array<long>"))
    both = possible.join(side(tokens, "b", "n", "tokens"), "b").join(side(tokens, "a", "n", "tokens"), "a")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(100 * shared >= similarity * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"), run_dir(spark, "near-duplicates"))
