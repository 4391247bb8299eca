"""Join documents whose sets of word n-grams overlap by a given Jaccard similarity.

All n-grams are ordered from rare to common by the number of documents that hold them. Two similar sets
must share an n-gram among the first few of each (the prefix), so only prefixes are joined. N-grams are
counted exactly: they are dealt to blocks by hash, and each block is counted by itself. Only those that
another document holds come back, so a document with enough n-grams of its own never enters the join.
Sizes, positions in the order and parity bitmaps of the whole sets rule out most candidate pairs; what
is left is compared once on the texts themselves.

Documents with equal sets are one node from the start. Within the documents that share an n-gram,
a first pass compares each one with the most copied one only; a second pass compares what is still
apart. Large groups of near copies so take a number of comparisons close to their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.shared import ARRAYS, broadcast_if_small, connected_components, packed_arrays, sum_arrays
from wearline.llm.words import mix, slices, text_parts, word_hashes
from wearline.session import materialize

COUNTERS = 2**17
MAPS = 4
#: Characters that are hashed at once; hashing takes some fifty times their size in memory.
HASHED_CHARS = 250_000
#: N-grams that a task counts at once.
BLOCK_NGRAMS = 1_000_000
#: Pairs that a task compares with the same text before another task gets its own copy of the text.
PAIRS_PER_COPY = 200
#: N-grams in more documents than this may count as common: they come last in the order without an exact count.
COMMON = 100_000


def ngram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order.

    Words are split at white space, A-Z in lower case. A text with fewer than ``n`` words is one n-gram;
    one without words has none.
    """
    sets = []
    for part in slices(texts, HASHED_CHARS):
        words, begins = word_hashes(texts[part])
        rolled = np.zeros(len(words), np.uint64)
        for k in range(n):
            ahead = words[k:]
            rolled[: len(ahead)] = mix(rolled[: len(ahead)] * np.uint64(0x9E3779B97F4A7C15) + ahead)
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            if b - a >= n:
                sets.append(np.unique(rolled[a: b - n + 1]))
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for k in range(a, b):
                    whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + words[k: k + 1])
                sets.append(whole)
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(47)).astype(np.int64)


def _keys(grams: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's block and its number within the block.

    Together they name the n-gram in the join. Blocks grow in number with the corpus, so that few n-grams share a name.
    """
    return ((grams >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), grams.astype(np.uint32)


def parity_maps(grams: np.ndarray) -> list[int]:
    """``MAPS`` x 64 bits, each telling whether an odd number of the set's hashes fall on it.

    Two sets differ in at least as many elements as their maps differ in bits.
    """
    odd = np.bincount((grams & np.uint64(64 * MAPS - 1)).astype(np.int64), minlength=64 * MAPS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80, row_key: str = "doc_id", text: str = "text",
                  common: int = COMMON) -> DataFrame:
    """(row_key, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of ``n``-word shingles have a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the smallest key reachable over links. Texts without words
    have no shingles and no links. Rows that repeat a key count as one document that has the links of
    all its texts; a null key is never linked. ``common`` affects speed only: n-grams in more documents
    are not counted exactly.
    """
    texts = docs.select(F.col(row_key).cast("long").alias("row_key"), F.col(text).alias("text"))
    if texts.groupBy("row_key").count().where("count > 1").isEmpty():
        sizes, components = _groups(texts, n, percent, common)
    else:
        rows = materialize(texts.withColumn("row", F.monotonically_increasing_id()), "shingle-rows")
        numbered = rows.select(F.when(F.col("row_key").isNotNull(), F.col("row")).alias("row_key"), "text")
        sizes, groups = _groups(numbered, n, percent, common)
        keys = rows.select("row_key", F.col("row").alias("node"))
        nameless = sizes.where("row_key is null")
        sizes = sizes.withColumnRenamed("row_key", "node").join(keys, "node").select("row_key", "size").union(nameless)
        grouped = keys.join(groups, "node").select("row_key", "component")
        lowest = grouped.groupBy("component").agg(F.min("row_key").alias("b"))
        components = connected_components(grouped.join(lowest, "component").select(F.col("row_key").alias("a"), "b"))
    return (sizes.select("row_key", F.col("size").cast("long").alias("n_shingles"))
            .join(components.withColumnRenamed("node", "row_key"), "row_key", "left")
            .select(F.col("row_key").alias(row_key), "n_shingles", F.coalesce("component", "row_key").alias("component_id")))


def _groups(texts: DataFrame, n: int, percent: int, common: int) -> tuple[DataFrame, DataFrame]:
    """The set size of every row of ``texts`` (row_key, text), and the component of every linked key. Keys are null or unique."""
    maps = [f"map{k}" for k in range(MAPS)]
    described = materialize(texts.mapInArrow(
        lambda batches: _described(batches, n), f"row_key long, size int, sign1 long, sign2 long, {' long, '.join(maps)} long, {ARRAYS}"), "shingle-sets")
    sizes = described.where("size is not null").select("row_key", "size")
    sets = described.where("size > 0 and row_key is not null").drop("block", "counts")
    nodes = sets.groupBy("size", "sign1", "sign2", *maps).agg(F.min("row_key").alias("node"), F.count("*").alias("copies"))
    nodes = materialize(nodes, "shingle-nodes")
    members = sets.select("row_key", "size", "sign1", "sign2").join(nodes.select("size", "sign1", "sign2", "node"), ["size", "sign1", "sign2"])
    same = members.select(F.col("row_key").alias("a"), F.col("node").alias("b")).where("a <> b")

    counters = np.zeros(COUNTERS, np.int64)
    for row in sum_arrays(described.where("counts is not null").select("block", "counts")).collect():
        counters[row["block"] * 1024: row["block"] * 1024 + 1024] = np.frombuffer(row["counts"], np.int64)
    distinct = texts.join(broadcast_if_small(nodes.select(F.col("node").alias("row_key"))), "row_key", "left_semi")
    postings = _postings(distinct, nodes, counters, n, percent, common)
    shared = postings.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    postings = materialize(postings.join(shared, "gram").join(nodes.drop("size", "sign1", "sign2"), "node"), "shingle-postings")

    # First pass: each node against the most copied one among those that share the n-gram.
    rank = F.struct("copies", (-F.col("node")).alias("node"), "size", "at", *maps)
    heads = postings.groupBy("gram").agg(F.max(rank).alias("h")).select(
        "gram", *(F.col(f"h.{c}").alias(f"{c}_b") for c in ("size", "at", *maps)), (-F.col("h.node")).alias("node_b"))
    pairs = postings.join(heads, "gram").where((F.col("node") != F.col("node_b")) & _may_link(percent))
    links = _verified(pairs, texts, n, percent)

    # Second pass: nodes that aren't connected to their n-gram's head against all that they aren't connected to.
    joined = connected_components(links)
    placed = postings.join(broadcast_if_small(joined), "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed, "shingle-placed")
    top = placed.groupBy("gram").agg(F.max(F.struct("copies", (-F.col("node")).alias("node"), "component")).alias("h"),
                                     F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("gram", F.col("h.component").alias("top"))
    placed = placed.join(top, "gram")
    apart = placed.where("component <> top")
    other = placed.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("node", "size", "at", "component", "top", *maps)))
    once = (F.col("component_b") == F.col("top_b")) | (F.col("node") < F.col("node_b"))
    pairs = apart.join(other, "gram").where((F.col("component") != F.col("component_b")) & once & _may_link(percent))
    return sizes, connected_components(same.union(links).union(_verified(pairs, texts, n, percent)))


def _described(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size, signature and parity maps of each text's set; then, in rows of their own, how many texts fall on each counter."""
    total, schema = np.zeros(COUNTERS, np.int64), None
    for batch in batches:
        keys = batch.column(0)
        for part, rows in text_parts(batch.column(1)):
            sets = ngram_sets(rows, n)
            total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
            numbers = [[s.sum(dtype=np.uint64).view(np.int64), mix(s).sum(dtype=np.uint64).view(np.int64), *parity_maps(s)] for s in sets]
            columns = [keys[part], pa.array([len(s) for s in sets], pa.int32()), *map(pa.array, np.array(numbers, np.int64).T.copy())]
            names = ["row_key", "size", "sign1", "sign2", *(f"map{k}" for k in range(MAPS)), "block", "counts"]
            out = pa.record_batch([*columns, pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names=names)
            schema = out.schema
            yield out
    if schema is not None:
        for counts in packed_arrays(dict(enumerate(total.reshape(-1, 1024)))):
            yield pa.record_batch([*(pa.nulls(len(counts), f.type) for f in list(schema)[:-2]), *counts.columns], schema=schema)


def _postings(texts: DataFrame, nodes: DataFrame, counters: np.ndarray, n: int, percent: int, common: int) -> DataFrame:
    """(node, size, gram, at): the n-grams in each text's prefix that other texts hold too, and their places in its order.

    First come n-grams that no other text has, then the others by their number of texts, at last the common ones.
    """
    spark, total = texts.sparkSession, int(counters.sum())
    blocks = total // BLOCK_NGRAMS + 1
    is_common = counters > max(common, 8 * total // COUNTERS)
    last = spark.sparkContext.broadcast(is_common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for part, rows in text_parts(batch.column(1), 2_000_000):
                sets = ngram_sets(rows, n)
                grams, owners = np.concatenate(sets), np.repeat(keys[part], [len(s) for s in sets])
                rare = ~last.value[_counter(grams)]
                (block, number), owners = _keys(grams[rare], blocks), owners[rare]
                by_block = np.argsort(block, kind="stable")
                block, number, owners = block[by_block], number[by_block], owners[by_block]
                edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1)) if len(block) else np.zeros(1, np.int64)
                runs = list(zip(edges[:-1], edges[1:], strict=True))
                yield pa.record_batch({"block": pa.array(block[edges[:-1]]), "numbers": pa.array([number[a:b].tobytes() for a, b in runs], pa.binary()),
                                       "owners": pa.array([_pack(owners[a:b]) for a, b in runs], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        number = np.frombuffer(b"".join(table.column("numbers").to_pylist()), np.uint32)
        owners = np.concatenate([_unpack(o) for o in table.column("owners").to_pylist()])
        order = np.argsort(number, kind="stable")
        number = number[order]
        seen = np.diff(np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1], [True]])))
        seen = np.repeat(seen, seen)
        many = seen > 1
        return pa.table({"node": owners[order[many]], "gram": (table.column("block")[0].as_py() << 32) + number[many].astype(np.int64), "seen": seen[many]})

    dealt = texts.select("row_key", "text").mapInArrow(deal, "block long, numbers binary, owners binary")
    held = dealt.groupBy("block").applyInArrow(count, "node long, gram long, seen long")
    prefix = F.expr(f"size - (size * {percent}L + 99) div 100 + 1")
    each = Window.partitionBy("node")
    held = held.select("node", "gram", F.count("*").over(each).alias("held"), F.row_number().over(each.orderBy("seen", "gram")).alias("rank"))
    sizes = nodes.select("node", "size", F.lit(0).alias("commons"))
    if not is_common.any():
        return _placed(held, sizes, prefix)

    order = spark.sparkContext.broadcast(counters)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in text_parts(batch.column(1)):
                found = []
                for grams in ngram_sets(rows, n):
                    some = grams[last.value[_counter(grams)]]
                    some = some[np.lexsort((some, order.value[_counter(some)]))]
                    ahead = len(grams) - (percent * len(grams) + 99) // 100 + 1 - (len(grams) - len(some))
                    block, number = _keys(some[: max(ahead, 0)], blocks)
                    found.append((len(some), (block << 32) + number.astype(np.int64)))
                yield pa.record_batch({"node": batch.column(0)[part], "commons": pa.array([c for c, _ in found], pa.int32()),
                                       "grams": pa.array([g for _, g in found], pa.list_(pa.int64()))})

    picked = materialize(texts.select("row_key", "text").mapInArrow(pick, "node long, commons int, grams array<long>").where("commons > 0"), "shingle-common")
    sizes = nodes.select("node", "size").join(picked.select("node", "commons"), "node", "left").fillna(0, ["commons"])
    late = picked.join(nodes.select("node", "size"), "node").select("node", "size", "commons", F.posexplode("grams").alias("place", "gram"))
    return _placed(held, sizes, prefix).union(late.select("node", "size", "gram", F.expr("size - commons + place").cast("int").alias("at")))


def _placed(held: DataFrame, sizes: DataFrame, prefix: Column) -> DataFrame:
    at = F.expr("size - commons - held + rank - 1").cast("int")
    return held.join(sizes, "node").withColumn("at", at).where(F.col("at") < prefix).select("node", "size", "gram", "at")


def _pack(keys: np.ndarray) -> bytes:
    """Differences of keys, lowest bytes first: nearly all zeros, which shuffles compress well."""
    return np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _may_link(percent: int) -> Column:
    """Conditions on size, position and parity that every linked pair meets (columns of the partner end in _b)."""
    size, size_b, at, at_b = (F.col(c).cast("long") for c in ("size", "size_b", "at", "at_b"))
    both = size + size_b
    shared = F.least(at, at_b) + 1 + F.least(size - at - 1, size_b - at_b - 1)
    apart = sum((F.bit_count(F.col(f"map{k}").bitwiseXOR(F.col(f"map{k}_b"))) for k in range(1, MAPS)),
                F.bit_count(F.col("map0").bitwiseXOR(F.col("map0_b"))))
    return ((F.least(size, size_b) * 100 >= F.greatest(size, size_b) * percent) & (shared * (100 + percent) >= both * percent)
            & (apart * (100 + percent) <= both * (100 - percent)))


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` (node, node_b) whose texts are similar enough, each compared once."""
    pairs = materialize(pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct(), "shingle-pairs")
    ends = pairs.select(F.col("a").alias("row_key")).union(pairs.select("b")).groupBy("row_key").agg(F.count("*").alias("n"))
    wanted = materialize(ends.select("row_key", F.expr(f"int(n div {PAIRS_PER_COPY}) + 1").alias("copies")), "shingle-wanted")
    found = texts.join(broadcast_if_small(wanted), "row_key").withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)")))
    for end, other in (("a", "b"), ("b", "a")):
        often = broadcast_if_small(wanted.where("copies > 1").select(F.col("row_key").alias(end), F.col("copies").alias("copies")))
        copy = F.coalesce(F.pmod(F.xxhash64(other), "copies"), F.lit(0)).cast("int")
        pairs = pairs.join(often, end, "left").withColumn(f"copy_{end}", copy).drop("copies")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in text_parts(batch.column(2), 300_000):
                left, right = ngram_sets(rows, n), ngram_sets(batch.column(3)[part].to_pylist(), n)
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
                good = [100 * s >= percent * (len(x) + len(y) - s) for s, x, y in zip(shared, left, right, strict=True)]
                yield batch.select([0, 1])[part].filter(pa.array(good, pa.bool_()))

    side = lambda key: found.select(F.col("row_key").alias(key), F.col("copy").alias(f"copy_{key}"), F.col("text").alias(f"text_{key}"))
    both = pairs.join(side("a"), ["a", "copy_a"]).join(side("b"), ["b", "copy_b"]).select("a", "b", "text_a", "text_b")
    return materialize(both.mapInArrow(compare, "a long, b long").distinct(), "shingle-links")


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, row_key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that are linked, directly or over others, with one of a smaller key.

    Of rows that repeat both key and text one stays. Rows with a null key, and texts without words, stay.
    """
    groups = similar_texts(docs, n, percent, row_key, text)
    dropped = groups.where(F.col(row_key) != F.col("component_id")).select(row_key).distinct()
    repeated = docs.groupBy(row_key).agg(F.count("*").alias("_rows")).where("_rows > 1").select(row_key)
    repeated = broadcast_if_small(repeated)
    kept = docs.join(broadcast_if_small(dropped), row_key, "left_anti")
    once = kept.join(repeated, row_key, "left_semi").dropDuplicates([row_key, text])
    return kept.join(repeated, row_key, "left_anti").union(once).select(*docs.columns)
