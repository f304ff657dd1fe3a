"""Near-duplicate documents by an exact join on their sets of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join finds every link in three steps:

1. A document in which more than the tolerated share of shingles occurs nowhere
   else has no link and leaves.  That is most of them.
2. Linked documents share one of their rarest shingles, as many as the threshold
   leaves room for.  Documents that share one, directly or through others, form
   a cluster.
3. Within a cluster the sets stand in a prefix tree, frequent shingles first.  A
   walk for some hundred sets at once counts their overlap with a shared beginning
   once for all sets that have it, and leaves out subtrees whose lengths can't
   reach the threshold or which are already linked with the sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm import meeting
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.recovery import checkpointed, sized_for_join
from ledgerflow.llm.words import SHINGLE_WORDS, WordHasher, shingle_sets

SIMILARITY_PERCENT = 80
#: Sets in one prefix tree; a larger cluster is joined in pairs of parts.
TREE_SETS = 4_000
#: Sets that walk a tree together, and nodes with rare shingles that they look at, about.
WALKED_SETS = 256
LISTED_NODES = 4_000_000
#: Most bytes of a tree's table of frequent shingles.
TABLE_BYTES = 128 << 20


def tolerated(size: int | np.ndarray, percent: int):
    """Most members of a set of that size that a linked set may lack."""
    return size - (size * percent + 99) // 100


# ------------------------------------------------------------------ step 1


def _shingle_blocks(size: int, percent: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for name, ids, sets in meeting.blocks(batches, lambda part: shingle_sets(part.column(1), hasher, size)):
            lengths = np.array([len(s) for s in sets], dtype=np.int64)
            hashes = np.concatenate(sets)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
            counts = np.diff(np.append(first, len(hashes)))
            owners = np.repeat(np.arange(len(sets), dtype=np.uint32), lengths)[order][first]
            digests = b"".join(hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets)
            documents = np.array([len(ids), *ids], dtype=np.int64).tobytes() + lengths.tobytes() + digests
            yield meeting.pack(name, hashes[first], counts, ranges, documents, owners)

    return run


def _lonely(levels: np.ndarray, owners: bytes) -> bytes:
    """How many shingles of each document occur nowhere else."""
    return np.bincount(np.frombuffer(owners, dtype=np.uint32)[levels == 0]).astype(np.uint32).tobytes()


def _kept(percent: int):
    def run(documents: bytes, answers: list[bytes]) -> pa.RecordBatch:
        n = int(np.frombuffer(documents, dtype=np.int64, count=1)[0])
        ids, lengths = np.frombuffer(documents, dtype=np.int64, count=2 * n, offset=8).reshape(2, -1)
        digests = [documents[k:k + 16] for k in range(8 + 16 * n, len(documents), 16)]
        lonely = np.zeros(n, dtype=np.int64)
        for answer in answers:
            part = np.frombuffer(answer, dtype=np.uint32)
            lonely[:len(part)] += part
        may_link = (lengths > 0) & (lonely <= tolerated(lengths, percent))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(lengths), pa.array([d if m else None for d, m in zip(digests, may_link)], pa.binary())],
            ["doc_id", "n_shingles", "digest"])

    return run


# ------------------------------------------------------------------ step 2


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                blobs = [s.tobytes() for s in shingle_sets(part.column(1), hasher, size)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(blobs, pa.binary())], ["doc_id", "shingles"])

    return run


def _set_blocks(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda part: [np.frombuffer(b.as_py(), dtype=np.uint64) for b in part.column(1)]
        for name, ids, sets in meeting.blocks(batches, read):
            hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
            documents = np.array([len(ids), *ids, *map(len, sets)], dtype=np.int64).tobytes() + b"".join(s.tobytes() for s in sets)
            yield meeting.pack(name, hashes, counts, ranges, documents)

    return run


def _rarest(percent: int):
    def run(documents: bytes, answers: list[bytes]) -> pa.RecordBatch:
        """The rarest shingles of each set, enough that a linked set has one of them too.

        Of sets that share one within the block, a pair appears once, not for every shingle.
        """
        n = int(np.frombuffer(documents, dtype=np.int64, count=1)[0])
        ids, lengths = np.frombuffer(documents, dtype=np.int64, count=2 * n, offset=8).reshape(2, -1)
        hashes = np.frombuffer(documents, dtype=np.uint64, offset=8 + 16 * n)
        levels = np.frombuffer(b"".join(answers), dtype=np.uint8)[np.searchsorted(np.unique(hashes), hashes)]
        owner = np.repeat(np.arange(n), lengths)
        order = np.lexsort((hashes, levels, owner))
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        chosen = order[place <= tolerated(lengths, percent)[owner]]
        chosen = chosen[levels[chosen] > 0]
        chosen = chosen[np.lexsort((owner[chosen], hashes[chosen]))]
        fresh = np.ones(len(chosen), dtype=bool)
        fresh[1:] = hashes[chosen[1:]] != hashes[chosen[:-1]]
        leader = owner[chosen][fresh][np.cumsum(fresh) - 1]
        fresh[np.unique(owner[chosen] * n + leader, return_index=True)[1]] = True
        chosen = chosen[fresh]
        return pa.RecordBatch.from_arrays([pa.array(ids[owner[chosen]]), pa.array(hashes[chosen].view(np.int64))], ["doc_id", "shingle"])

    return run


# ------------------------------------------------------------------ step 3


class PrefixTree:
    """Sorted arrays of numbers in a tree whose nodes hold what their sets have in common.

    Node k covers ``sets[first[k]:last[k]]`` and the places ``start[k]:end[k]`` of
    each of them.  Nodes are numbered by ``depth``, and one of ``leaf`` ends each set.
    ``order`` tells which of the given arrays each of ``sets`` is.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        # Big-endian bytes sort like the numbers.
        keys = [s.astype(">u4").tobytes() for s in sets]
        self.order = np.array(sorted(range(len(sets)), key=keys.__getitem__))
        self.sets = [sets[k] for k in self.order]
        shared = np.zeros(len(sets), dtype=np.int64)
        for k in range(1, len(sets)):
            a, b = self.sets[k - 1], self.sets[k]
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            at = int(differ.argmax()) if n else 0
            shared[k] = at if n and differ[at] else n
        nodes, level, depth = [], [(0, len(sets), 0, 0)], 0
        while level:
            below = []
            for first, last, start, parent in level:
                end = int(shared[first + 1:last].min()) if last - first > 1 else len(self.sets[first])
                if last - first > 1:
                    cuts = [first, *(np.flatnonzero(shared[first + 1:last] == end) + first + 1).tolist(), last]
                    below += [(a, b, end, len(nodes)) for a, b in zip(cuts, cuts[1:])]
                nodes.append((first, last, start, end, parent, depth))
            level, depth = below, depth + 1
        self.first, self.last, self.start, self.end, self.parent, self.depth = np.array(nodes).T
        single = np.flatnonzero(self.last - self.first == 1)
        self.leaf = single[np.argsort(self.first[single])]


class Overlaps:
    """How many numbers sets have in common, counted along a :class:`PrefixTree` for many sets at once.

    Numbers are ranks by frequency, and ``counts`` tells in how many sets each occurs.
    Frequent ones are columns of a table; of the others, the nodes that hold them are listed.
    """

    def __init__(self, tree: PrefixTree, counts: np.ndarray) -> None:
        self.tree = tree
        nodes, sets = len(tree.first), len(tree.sets)
        common = int(np.count_nonzero(counts > 1))
        self.columns = min(int(np.count_nonzero(counts[:common] * 16 > sets)), TABLE_BYTES // nodes)
        segments = [tree.sets[f][a:b] for f, a, b in zip(tree.first.tolist(), tree.start.tolist(), tree.end.tolist())]
        self.segments, node, number = self._table(segments, common)
        self.members, owner, rare = self._table(tree.sets, common)
        order = np.argsort(number, kind="stable")
        self.holders = node[order]
        begins = np.searchsorted(number[order], np.arange(self.columns, common + 1))
        self.begin, self.length = begins[rare - self.columns], np.diff(begins)[rare - self.columns]
        self.rare_from = np.searchsorted(owner, np.arange(sets + 1))
        #: Listed nodes to look at for each set.
        self.cost = np.bincount(owner, self.length, sets)

    def _table(self, parts: list[np.ndarray], common: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Frequent numbers of each part as a table, and the others (but those of one set) as pairs."""
        part, number = np.repeat(np.arange(len(parts)), [len(x) for x in parts]), np.concatenate(parts)
        table = np.zeros((len(parts), self.columns), dtype=bool)
        frequent = number < self.columns
        table[part[frequent], number[frequent]] = True
        listed = ~frequent & (number < common)
        return table, part[listed], number[listed]

    def between(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The overlap of each of ``others`` with each of ``rows``; subtrees without any of ``others`` are left out."""
        tree = self.tree
        wanted = np.zeros(len(tree.sets) + 1, dtype=np.int64)
        wanted[others + 1] = 1
        wanted = np.cumsum(wanted)
        walked = wanted[tree.last] > wanted[tree.first]
        place, nodes = np.cumsum(walked) - 1, np.flatnonzero(walked)
        overlap = np.zeros((len(nodes), len(rows)), dtype=np.float32)
        for at in range(0, self.columns, 1024):
            part = slice(at, at + 1024)
            overlap += self.segments[nodes, part].astype(np.float32) @ self.members[rows, part].astype(np.float32).T
        listed = np.concatenate([np.arange(self.rare_from[k], self.rare_from[k + 1]) for k in rows])
        length = self.length[listed]
        row = np.repeat(np.repeat(np.arange(len(rows)), self.rare_from[rows + 1] - self.rare_from[rows]), length)
        holder = self.holders[np.arange(len(row)) + np.repeat(self.begin[listed] - np.cumsum(length) + length, length)]
        inside = walked[holder]
        overlap += np.bincount(place[holder[inside]] * len(rows) + row[inside], minlength=overlap.size).reshape(overlap.shape)
        # What a shared beginning has in common with a set counts for all that is below.
        levels = np.flatnonzero(np.diff(tree.depth[nodes])) + 1
        for a, b in zip(levels, np.append(levels[1:], len(nodes))):
            overlap[a:b] += overlap[place[tree.parent[nodes[a:b]]]]
        return overlap[place[tree.leaf[others]]].astype(np.int64)


def linked_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the number of the first set that it reaches by links."""
    _, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_frequency = np.argsort(-counts, kind="stable")
    frequency = np.argsort(by_frequency)
    tree = PrefixTree([np.sort(part) for part in np.split(frequency[ranks], np.cumsum([len(s) for s in sets])[:-1])])
    overlaps = Overlaps(tree, counts[by_frequency])
    sizes = np.array([len(s) for s in tree.sets])
    groups = tree.order.copy()
    left = np.arange(len(sets))
    while len(left):
        # Sets of the largest group go first, as they need no comparison with one another.
        members = np.bincount(groups[left], minlength=len(sets))[groups[left]]
        left = left[np.lexsort((groups[left], -members))]
        rows = left[:max(1, min(WALKED_SETS, int(np.searchsorted(np.cumsum(overlaps.cost[left]), LISTED_NODES))))]
        others = left if (groups[rows] != groups[rows[0]]).any() else left[groups[left] != groups[rows[0]]]
        left = left[len(rows):]
        others = others[(sizes[others] * 100 >= sizes[rows].min() * percent) & (sizes[others] * percent <= sizes[rows].max() * 100)]
        if not len(others):
            continue
        overlap = overlaps.between(rows, others)
        linked = 100 * overlap >= percent * (sizes[others][:, None] + sizes[rows] - overlap)
        for row, found in zip(rows, linked.T):
            reached = groups[others[found]]
            reached = np.unique(reached[reached != groups[row]])
            if len(reached):
                reached = np.append(reached, groups[row])
                groups[np.isin(groups, reached)] = reached.min()
    out = np.empty(len(sets), dtype=np.int64)
    out[tree.order] = groups
    return out.tolist()


def _joined(percent: int):
    def run(cluster: pa.Table) -> pa.Table:
        rows = cluster.select(["doc_id", "shingles"]).combine_chunks().sort_by("doc_id")
        ids = rows.column("doc_id").to_pylist()
        groups = linked_groups([np.frombuffer(b.as_py(), dtype=np.uint64) for b in rows.column("shingles")], percent)
        links = [(ids[k], ids[g]) for k, g in enumerate(groups) if g != k]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT, tree_sets: int = TREE_SETS) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    the document reaches by links (its own if it has none).  ``id_col`` holds
    integers; a row without one can't be named in a group and is left out, and rows
    with the same id are in one group.  A null, empty or wordless text has no shingles and no links;
    one with fewer words than a shingle has its word sequence as its only shingle.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    characters = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    packed = texts.mapInArrow(_shingle_blocks(words, percent, meeting.ranges_for(characters / 6)), meeting.PACKED)
    # The digest names a document's set; it is null where no link is possible.
    sized = checkpointed(meeting.counted(packed, _kept(percent), "doc_id long, n_shingles long, digest binary", _lonely))

    # Documents with one set are joined as one, by the smallest id.
    classes = checkpointed(sized.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    sets = checkpointed(texts.join(sized_for_join(classes.select("doc_id")), "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles binary"))
    hashes = sets.agg(F.coalesce(F.sum(F.octet_length("shingles")) / 8, F.lit(0))).first()[0]
    rare = meeting.counted(sets.mapInArrow(_set_blocks(meeting.ranges_for(hashes)), meeting.PACKED), _rarest(percent),
                           "doc_id long, shingle long")
    shared = rare.select(F.col("doc_id").alias("a"), F.min("doc_id").over(Window.partitionBy("shingle")).alias("b"))
    clusters = connected_components(shared)

    member = clusters.join(clusters.groupBy("component").agg(F.ceil(F.count("*") / tree_sets).alias("parts")), "component")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    placed = member.select(F.col("node").alias("doc_id"), "component", F.explode(pairs).alias("pair"))
    links = sets.join(placed, "doc_id").groupBy("component", "pair").applyInArrow(_joined(percent), "a long, b long")
    groups = connected_components(links)

    named = classes.join(groups, classes.doc_id == groups.node, "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return sized.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
