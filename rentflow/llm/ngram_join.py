"""Jaccard self-join of documents on word n-grams, giving connected groups of near copies.

Candidates come from a size-aware heavy-light join. Two sets of a and b
shingles with Jaccard similarity t or more share at least t / (1 + t) * (a + b)
of them, so:

- a light (small) set enumerates its subsets of every size that a partner
  could share whole; two light sets link exactly when they meet in a subset
  that is large enough;
- a heavy (large) set stands in the inverted lists of its rarest shingles, as
  many as any partner must hit once. Light sets near the boundary stand there
  as well, so pairs across it are found.

A set size is light as long as its subsets cost less than its inverted lists.

Lists with the same members count once. Every list is scanned in blocks of bounded size. A parity
sketch of each set, as long as its size needs, bounds the difference of two
sets from below, which rules out nearly all pairs without losing one. What passes is reduced to a spanning
forest per list, so even a list of thousands of near copies adds no more rows
than it has members. The forests join into clusters, and within a cluster all
sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.components import components
from rentflow.llm.tables import likely_in, stored
from rentflow.llm.textbatch import mix, shingle_sets, slices, words

#: Bits of the shortest sketch, and bits per shingle that tell unrelated sets apart.
SKETCH_BITS, BITS_PER_SHINGLE = 512, 0.75
#: Members that one task compares with each other or with as many others.
BLOCK = 2048
#: Comparing two members of an inverted list costs about as much as this many subset rows.
LIST_COST = 8
#: Bytes of text whose shingles are made at a time.
PART_BYTES = 1 << 19
#: Shingles among which a task counts repeated ones.
COUNTED_SHINGLES = 1 << 22
#: Cells of the table from which common shingles are counted, a slice at a time.
TABLE_CELLS = 1 << 22
#: Most shingles whose frequency orders the inverted lists: a fixed bound on what is broadcast.
FREQUENT = 1 << 17


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of few texts, as workers keep the memory that the largest one took."""
    return slices(batch, limit=PART_BYTES)


def required(a, b, t: float):
    """Fewest common shingles of sets of ``a`` and ``b`` shingles with Jaccard similarity ``t`` or more."""
    return np.ceil(t / (1 + t) * (a + b) - 1e-9)


def lists_of(n: int, t: float) -> int:
    """Number of inverted lists a set of ``n`` shingles needs to meet every partner in one."""
    return n - ceil(t * n - 1e-9) + 1


def subsets_of(n: int, t: float) -> int:
    """Number of subsets of a set of ``n`` shingles that a partner could share whole."""
    return sum(comb(n, k) for k in range(n - ceil(t * n - 1e-9) + 1))


def light_size(t: float) -> int:
    """Largest set size for which enumerating subsets is cheaper than inverted lists."""
    n = 1
    while subsets_of(n + 1, t) <= LIST_COST * lists_of(n + 1, t):
        n += 1
    return n


def set_digest(found: np.ndarray) -> int:
    """64-bit digest of a set of hashes, whatever their order."""
    return int(mix(mix(found).sum(keepdims=True) + np.uint64(len(found)))[0].view(np.int64))


def sketch_level(n: np.ndarray) -> np.ndarray:
    """How often the shortest sketch is doubled for sets of ``n`` shingles."""
    return np.ceil(np.log2(np.maximum(BITS_PER_SHINGLE * n / SKETCH_BITS, 1))).astype(np.int64)


def parity_sketch(found: np.ndarray) -> bytes:
    """Bits that are each the parity of the elements that fall on them: two sketches differ in no more bits than their sets."""
    bits = SKETCH_BITS << int(sketch_level(np.array(len(found))))
    counts = np.bincount((found >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def folded(sketch: np.ndarray, bits: int) -> np.ndarray:
    """Sketches (one a row) cut to ``bits``, as shorter sketches of the same sets would be."""
    while 64 * sketch.shape[1] > bits:
        half = sketch.shape[1] // 2
        sketch = sketch[:, :half] ^ sketch[:, half:]
    return sketch


def join_keys(found: np.ndarray, t: float, light: int, frequent: np.ndarray) -> np.ndarray:
    """Keys under which a sorted set meets its possible partners: subset hashes and rarest shingles."""
    n, keys = len(found), []
    if n <= light:
        spread = mix(found)
        for k in range(n - ceil(t * n - 1e-9) + 1):
            gone = np.array([spread[list(c)].sum() for c in combinations(range(n), k)], np.uint64) if k else np.zeros(1, np.uint64)
            keys.append(mix(spread.sum() - gone + np.uint64(n - k)))
    if n >= ceil(t * (light + 1) - 1e-9):
        rank = np.searchsorted(frequent["hash"], found)
        held = frequent["hash"][np.minimum(rank, len(frequent) - 1)] == found if len(frequent) else np.zeros(n, bool)
        often = np.where(held, frequent["n"][np.minimum(rank, len(frequent) - 1)], 0) if len(frequent) else np.zeros(n, np.int64)
        keys.append(found[np.lexsort((found, often))[:lists_of(n, t)]])
    return np.concatenate(keys) if keys else found[:0]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest connected position of each of ``n`` positions under links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _forest(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each connected member to its group's first member."""
    root = _roots(len(names), a, b)
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[root[moved]], names[moved]


def similar_sketches(group: np.ndarray, sizes: np.ndarray, sketches: list[bytes], t: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of one group whose sizes and parity sketches allow similarity ``t``, as a spanning forest.

    Rows are sorted by group and size. Sets with sketches of one length are
    compared with each other and with larger ones, whose sketches are folded.
    """
    level, a, b = sketch_level(sizes), [], []
    reach = sketch_level(sizes / t)
    for step in np.unique(level).tolist():
        bits = SKETCH_BITS << step
        rows = np.flatnonzero((level >= step) & (level <= reach[level == step].max()))
        table = np.empty((len(rows), bits // 64), np.uint64)
        for own in np.unique(level[rows]).tolist():
            at = np.flatnonzero(level[rows] == own)
            table[at] = folded(np.frombuffer(b"".join([sketches[i] for i in rows[at].tolist()]), np.uint64).reshape(len(at), -1), bits)
        x, y = _near_rows(group[rows], sizes[rows], table, level[rows] == step, t)
        a.append(rows[x])
        b.append(rows[y])
    return _forest(np.arange(len(group)), np.concatenate(a), np.concatenate(b))


def _near_rows(group: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, first: np.ndarray, t: float) -> tuple[np.ndarray, np.ndarray]:
    """Links from rows flagged ``first`` to later ones of their group.

    All groups are compared at once: each row with the next one, the one after
    that, and so on, until the sizes of a group differ too much.
    """
    left, a, b, held = np.flatnonzero(first), [], [], 0
    for step in range(1, len(group)):
        left = left[left + step < len(group)]
        right = left + step
        near = (group[left] == group[right]) & (sizes[left] >= t * sizes[right] - 1e-9)
        left, right = left[near], right[near]
        if not len(left):
            break
        both = sizes[left] + sizes[right]
        most = both - 2 * np.ceil(t / (1 + t) * both - 1e-9)
        rows = max(1, TABLE_CELLS // sketches.shape[1])
        differ = np.concatenate([np.bitwise_count(sketches[left[i:i + rows]] ^ sketches[right[i:i + rows]]).sum(axis=1, dtype=np.int64)
                                 for i in range(0, len(left), rows)])
        a.append(left[differ <= most])
        b.append(right[differ <= most])
        held += len(a[-1])
        if held > 1 << 20:
            x, y = _forest(np.arange(len(group)), np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
    return (np.concatenate(a), np.concatenate(b)) if a else (left[:0], left[:0])


def similar_sets(sets: list[np.ndarray], t: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose sets have Jaccard similarity ``t`` or more, by exact counts of common elements.

    Counts add up over slices of elements, so memory depends on the number of sets and not on their sizes.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, TABLE_CELLS // len(sets)))
    for first in range(0, columns, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[part], column[part] - first] = 1
        common += table @ table.T
    a, b = [], []
    for i in range(0, len(sets), 256):
        x, y = np.nonzero(common[i:i + 256, i:] >= required(sizes[i:i + 256, None], sizes[None, i:], t) - 0.25)
        a.append(x[y > x] + i)
        b.append(y[y > x] + i)
    return np.concatenate(a), np.concatenate(b)


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from a stream sorted by its leading columns, with the rows where groups begin and the end."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        if all(held[0].column(k)[-1] == batch.column(k)[-1] for k in range(keys)):
            continue
        table = pa.concat_tables(held).combine_chunks()
        edges = _edges(table, keys)
        yield table.slice(0, edges[-2]), edges[:-1]
        held = [table.slice(edges[-2])]
    if held:
        table = pa.concat_tables(held).combine_chunks()
        yield table, _edges(table, keys)


def _edges(table: pa.Table, keys: int) -> np.ndarray:
    heads = [table.column(k).to_numpy() for k in range(keys)]
    inner = np.flatnonzero(np.any([h[1:] != h[:-1] for h in heads], axis=0)) + 1
    return np.unique([0, *inner, len(table)])


def _blocked(members: DataFrame, size: str, name: str) -> DataFrame:
    """Give members of groups larger than a block to one group per pair of blocks: adds ``x`` and ``y``."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(name), blocks).cast("int")
    return members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumns({"x": F.least("_own", "_other"), "y": F.greatest("_own", "_other")}).drop("_own", "_other")


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles and about how often each occurs, sorted by hash.

    Tasks report the shingles they meet repeatedly in different texts. The
    result only orders the inverted lists, so no link depends on it.
    """
    def counted(seen: list[np.ndarray]) -> pa.RecordBatch:
        met = np.concatenate([*seen, np.zeros(0, np.uint64)])
        seen.clear()
        met.sort()
        heads = np.flatnonzero(np.append(True, met[1:] != met[:-1])[:len(met)])
        times = np.diff(heads, append=len(met))
        keep = times > 2
        return pa.RecordBatch.from_arrays([pa.array(met[heads[keep]].view(np.int64)), pa.array(times[keep])], ["hash", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        for batch in batches:
            for part in _parts(batch):
                new = {set_digest(x): x for x in shingle_sets(words(part.column(0)), size)}.values()
                seen += new
                held += sum(map(len, new))
                if held > COUNTED_SHINGLES:
                    yield counted(seen)
                    held = 0
        yield counted(seen)

    found = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "hash").limit(FREQUENT).toArrow()
    out = np.zeros(len(found), [("hash", np.uint64), ("n", np.int64)])
    out["hash"], out["n"] = found["hash"].to_numpy().view(np.uint64), found["n"].to_numpy()
    return np.sort(out, order="hash")


def near_copies(docs: DataFrame, shingle: int = 4, similarity: float = 0.85, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by Jaccard similarity of their word shingles.

    Returns one row per input row: id, n_shingles, component_id (the smallest
    id reachable by links, its own included) and digest (equal for equal
    shingle sets, null for empty ones). Words are white-space separated with
    A-Z folded. A text with fewer words than a shingle has one, its whole
    sequence; null texts and texts without words have none and link with
    nothing. Equal sets are one member, however
    many rows hold them. Rows with equal ids stay separate rows. Rows without an
    id link like others; a group without any id has none as its component_id.
    """
    t, light = similarity, light_size(similarity)
    # Rows without an id are told apart by a checksum of their text.
    name = F.coalesce(docs[id_column].cast("string"), F.concat(F.lit("text "), F.xxhash64(docs[text])))
    plain = docs.select(docs[id_column].alias("id"), name.alias("name"), docs[text].alias("text"))
    frequent = frequent_shingles(plain, shingle)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for part in _parts(batch):
                sets = shingle_sets(words(part.column("text")), shingle)
                digests = [set_digest(s) if len(s) else None for s in sets]
                new = [i for i, d in enumerate(digests) if d is not None and d not in met and not met.add(d)]
                keys, sketches = [None] * len(sets), [None] * len(sets)
                for i in new:
                    keys[i], sketches[i] = join_keys(sets[i], t, light, frequent).view(np.int64), parity_sketch(sets[i])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("name"), pa.array(digests, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["id", "name", "digest", "n", "keys", "sketch"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = stored(plain.mapInArrow(describe, f"id {kind}, name string, digest long, n long, keys array<long>, sketch binary"), "shingle-sets")
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lists that hold more than one set, named by their members."""
        for table, edges in _runs(batches, 1):
            key, digest = table["key"].to_numpy(), table["digest"].to_numpy()
            new = np.append(True, (key[1:] != key[:-1]) | (digest[1:] != digest[:-1]))
            first = np.searchsorted(np.flatnonzero(new), edges)
            digest, n = digest[new], np.diff(first)
            named = mix(np.add.reduceat(mix(digest.view(np.uint64)), first[:-1])).view(np.int64)
            kept = np.repeat(n > 1, n)
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (np.repeat(named, n), digest, np.repeat(n, n))], ["key", "digest", "members"])

    # A task describes a set once; other tasks may have described it too.
    shared = rows.where(F.col("keys").isNotNull()).select(F.explode("keys").alias("key"), "digest") \
        .repartition("key").sortWithinPartitions("key", "digest").mapInArrow(meet, "key long, digest long, members long").distinct()
    sketches = rows.where(F.col("sketch").isNotNull()).select(F.col("digest").alias("_digest"), "n", "sketch").dropDuplicates(["_digest"])
    posted = _blocked(shared.join(sketches, F.col("digest") == F.col("_digest")), "members", "digest")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _runs(batches, 3):
            names, group = table["digest"].to_numpy(), np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            a, b = similar_sketches(group, table["n"].to_numpy(), table["sketch"].to_pylist(), t)
            apart = names[a] != names[b]
            yield pa.RecordBatch.from_arrays([pa.array(names[a][apart]), pa.array(names[b][apart])], ["a", "b"])

    met = posted.select("key", "x", "y", "digest", "n", "sketch").repartition("key", "x", "y") \
        .sortWithinPartitions("key", "x", "y", "n").mapInArrow(scan, "a long, b long")
    clusters = stored(components(met), "shingle-clusters")

    # Exact comparison: one text per distinct set, within its cluster.
    counts = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("members")).withColumnRenamed("component", "_component")
    wanted = clusters.join(counts, F.col("component") == F.col("_component")).drop("_component")
    holders = rows.where(F.col("digest").isNotNull() & F.col("sketch").isNotNull()).groupBy("digest").agg(F.min("name").alias("holder"))
    wanted = stored(wanted.join(holders, F.col("node") == F.col("digest")).select("node", "component", "members", "holder"), "shingle-holders")
    texts = _blocked(likely_in(plain, "name", wanted, "holder").join(wanted, F.col("name") == F.col("holder")), "members", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _runs(batches, 3):
            for first, end in zip(edges[:-1], edges[1:]):
                group = table.slice(first, end - first)
                names = group["node"].to_numpy()
                sets = [s for part in group.to_batches() for cut in _parts(part) for s in shingle_sets(words(cut.column("text")), shingle)]
                # Rows that share a holder's id but hold another text drop out here.
                own = [i for i, s in enumerate(sets) if len(s) and set_digest(s) == names[i]]
                if len(own) > 1:
                    a, b = _forest(names[own], *similar_sets([sets[i] for i in own], t))
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    links = texts.select("component", "x", "y", "node", "text").repartition("component", "x", "y") \
        .sortWithinPartitions("component", "x", "y").mapInArrow(compare, "a long, b long")
    linked = stored(components(links), "shingle-links")

    grouped = rows.select("id", "digest", "n").join(linked, F.col("digest") == F.col("node"), "left") \
        .withColumn("group", F.coalesce("component", "digest"))
    # Stored first, so that Spark can split the rows of a large group in the join.
    firsts = stored(grouped.where(F.col("digest").isNotNull()).groupBy(F.col("group").alias("_group")).agg(F.min("id").alias("first")), "group-firsts")
    return grouped.join(firsts, F.col("group") == F.col("_group"), "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id"), "digest")
