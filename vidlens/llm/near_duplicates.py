"""Near-duplicate documents by order MinHash, verified by banded alignment.

Each sketch of a document takes the few five-word shingles with the smallest hashes,
a repeated shingle counting anew at each occurrence, and keeps them in text order.
So equal sketches point at texts that share shingles in the same order, which is
what few edits leave. Candidates are aligned word by word: their similarity is the
number of words matched in order over the number of all words of both texts,
matched ones counted once.

Sketches find almost all links. An exact search finds those they miss between texts
that share four fifths of their shingles or more. It first counts, for every text,
the shingles that any other text has too, then those that texts outside its own group of
linked copies have. With less than four fifths of those a text can't be in a further pair,
whatever passages it shares, so hardly any text is left to be joined on its shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.llm.components import components
from vidlens.llm.text_batches import text_slices, with_text_columns
from vidlens.llm.word_codes import WordCodes, mixed
from vidlens.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With one word in 20 changed, texts share a sketch with a chance of 0.25, any of 16 with 0.99.
SKETCHES, SKETCH_SHINGLES = 16, 3
PART_SHINGLES = 4_000_000  # shingles that a task compares at once
ALIGNED_ROWS = 4096  # words of one text aligned with the same stretch of the other
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_codes(words: np.ndarray) -> np.ndarray:
    """A code for each run of five words; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    codes = np.zeros(count, np.uint64)
    for i in range(width):
        codes = codes * GOLDEN + words[i:i + count]
    return mixed(codes)


def occurrence_labelled(codes: np.ndarray) -> np.ndarray:
    """Codes that differ between the first, second, ... occurrence of a shingle."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    again = ranked[1:] == ranked[:-1]
    if not again.any():
        return codes
    places = np.arange(len(codes))
    first = np.maximum.accumulate(np.where(np.r_[True, ~again], places, 0))
    labelled = codes.copy()
    labelled[order] = mixed(ranked + (places - first).astype(np.uint64) * GOLDEN)
    return labelled


def order_sketches(codes: np.ndarray) -> np.ndarray:
    """One code per sketch, of its smallest shingles in text order."""
    factors = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    taken = min(SKETCH_SHINGLES, len(codes))
    if not taken:
        return factors[:0]
    hashes = occurrence_labelled(codes)[None, :] * factors[:, None]
    smallest = np.sort(np.argpartition(hashes, taken - 1, axis=1)[:, :taken], axis=1)
    sketches = factors.copy()
    for i in range(taken):
        sketches = sketches * GOLDEN + codes[smallest[:, i]]
    return mixed(sketches)


def aligned(a: list[int], b: list[int], band: int) -> int:
    """Longest common subsequence of two code sequences, at least within ``band`` places of the diagonal.

    Bit j of ``free`` is set while place ``low + j`` of ``b`` adds nothing to the count,
    so a whole row of the alignment is one sum of long integers.
    """
    matched = low = width = free = 0
    for start in range(0, len(a), ALIGNED_ROWS):
        base, top = min(len(b), max(0, start - band)), min(len(b), start + ALIGNED_ROWS + band)
        left = base - low
        matched += left - (free & ((1 << left) - 1)).bit_count()
        full = (1 << (top - base)) - 1
        free = (free >> left) | (full >> (width - left) << (width - left))
        low, width = base, top - base
        places: dict[int, int] = {}
        for j in range(width):
            places[b[low + j]] = places.get(b[low + j], 0) | 1 << j
        for code in a[start:start + ALIGNED_ROWS]:
            met = free & places.get(code, 0)
            if met:
                free = ((free + met) | (free - met)) & full
    return matched + width - free.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Ordered similarity of two sequences of codes; 0 as soon as it can't reach ``least``."""
    total = len(a) + len(b)
    if not total:
        return 1.0
    needed = least / (1 + least) * total
    if min(len(a), len(b)) < needed:
        return 0.0
    # Words that only one text has can't be matched.
    left, right = a[np.isin(a, b)], b[np.isin(b, a)]
    if min(len(left), len(right)) < needed:
        return 0.0
    unequal = np.flatnonzero(left[:len(right)] != right[:len(left)])
    same = int(unequal[0]) if len(unequal) else min(len(left), len(right))
    matched = same + aligned(left[same:].tolist(), right[same:].tolist(), int(total - 2 * needed) + 1)
    share = matched / (total - matched)
    return share if share >= least else 0.0


def words_of(text: str | None) -> list[str]:
    """The compared words: letter case and white space don't count."""
    return (text or "").lower().split()


def node_of(content: bytes) -> int:
    """The first half of a content digest as a number."""
    return int.from_bytes(content[:8], "little", signed=True)


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, text and a code of the exact text, which tells apart rows that share a key."""
    return docs.select(F.col(key).alias("doc"), F.col(text).alias("body"), F.xxhash64(text).alias("body_code"))


def sketch_documents(texts: DataFrame) -> DataFrame:
    """doc, body_code, a digest of the text's words, its ``node`` and number of shingles, and its sketches."""
    def setup():
        codes = WordCodes()

        def compute(bodies: list) -> dict:
            words = [codes.of(words_of(t)) for t in bodies]
            shingles = [shingle_codes(w) for w in words]
            contents = [xxhash.xxh3_128_digest(w.tobytes()) for w in words]
            return {"content": contents, "node": [node_of(c) for c in contents], "size": [len(s) for s in shingles],
                    "sketches": [order_sketches(s).view(np.int64) for s in shingles]}

        return compute

    return with_text_columns(texts, "body", setup, "content binary, node long, size int, sketches array<long>",
                             ["doc", "body_code"])


def candidate_pairs(grouped: DataFrame) -> DataFrame:
    """Pairs of texts with an equal sketch: each text with three leaders of its group.

    ``grouped`` has ``id``, ``node`` and ``sketch``. Links run through a group's leaders,
    which differ from group to group, so the number of pairs stays in proportion to
    the number of texts. Similar texts of a large group that no leader joins are left
    to ``shingle_pairs``.
    """
    leaders = (grouped.groupBy("sketch")
               .agg(F.min_by("id", "node").alias("low"), F.max_by("id", "node").alias("high"),
                    F.min_by("id", F.xxhash64("node", "sketch")).alias("other"))
               .where("low != high").select("sketch", F.explode(F.array("low", "high", "other")).alias("leader")))
    return (grouped.join(leaders, "sketch").where("id != leader")
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def slice_numbers() -> Iterator[int]:
    """Numbers for the slices of texts that a task packs, different from those of any other task."""
    return count(TaskContext.get().partitionId() << 32)


def packed_shingles(number: int, nodes: np.ndarray, owners: np.ndarray, shingles: list[np.ndarray],
                    parts: int) -> pa.RecordBatch:
    """The shingles of a slice of texts by range of code, packed by text: part, slice, nodes, owners, counts, shingles.

    A shingle costs four bytes in the shuffle: the upper half of its code is in its part.
    Owners are left out where each text is its own.
    """
    text = np.repeat(np.arange(len(nodes)), [len(s) for s in shingles])
    codes = np.concatenate(shingles)
    part = ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    rows = []
    for own in np.split(order, starts[1:]) if len(used) else []:
        which, counts = np.unique(text[own], return_counts=True)
        owned = owners[which] if owners is not nodes else owners[:0]
        rows.append([x.tobytes() for x in (nodes[which], owned, counts.astype(np.int32), codes[own].astype(np.uint32))])
    packed = [pa.array([r[i] for r in rows], pa.binary()) for i in range(4)]
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), number)), *packed],
                                      names=["part", "slice", "nodes", "owners", "counts", "shingles"])


PACKED = "part long, slice long, nodes binary, owners binary, counts binary, shingles binary"


def by_shingle(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts of one range of codes, and for each of their shingles: place of the text, code, uses, whether several owners have it."""
    nodes, owners, counts, shingles = (
        np.frombuffer(b"".join(part.column(n).to_pylist()), t)
        for n, t in (("nodes", np.int64), ("owners", np.int64), ("counts", np.int32), ("shingles", np.uint32)))
    order = np.argsort(shingles, kind="stable")
    ranked, text = shingles[order], np.repeat(np.arange(len(nodes)), counts)[order]
    owner = (owners if len(owners) else nodes)[text]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    uses = np.diff(np.r_[starts, len(ranked)])
    mixed_up = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
    return nodes, text, ranked, np.repeat(uses, uses), np.repeat(mixed_up, uses)


def count_shared(part: pa.Table) -> pa.Table:
    """Of one range of codes, how many shingles of each text other owners have too, packed by slice: slice, nodes, shared."""
    nodes, text, _, _, mixed_up = by_shingle(part)
    shared = np.bincount(text[mixed_up], minlength=len(nodes)).astype(np.int32)
    ends = np.cumsum(pc.binary_length(part.column("nodes")).to_numpy() // nodes.itemsize)[:-1]
    packed = [[x[s > 0].tobytes() for x in (n, s)] for n, s in zip(np.split(nodes, ends), np.split(shared, ends))]
    return pa.table({"slice": part.column("slice"), "nodes": pa.array([p[0] for p in packed], pa.binary()),
                     "shared": pa.array([p[1] for p in packed], pa.binary())})


def total_shared(ranges: pa.Table) -> pa.Table:
    """Of one slice, how many shingles of each text other owners have too, over all ranges of codes: node, shared."""
    nodes, shared = (np.frombuffer(b"".join(ranges.column(n).to_pylist()), t)
                     for n, t in (("nodes", np.int64), ("shared", np.int32)))
    found, text = np.unique(nodes, return_inverse=True)
    return pa.table({"node": found, "shared": np.bincount(text, shared, len(found)).astype(np.int64)})


def count_uses(part: pa.Table) -> pa.Table:
    """Of one range of codes, the shingles of each text that other owners have too, with their uses: id, uses, shingles."""
    nodes, text, ranked, uses, mixed_up = by_shingle(part)
    node = nodes[text]
    own = np.flatnonzero(mixed_up)
    own = own[np.argsort(node[own], kind="stable")]
    found, starts = np.unique(node[own], return_index=True)
    codes = ranked[own].astype(np.int64) | part.column("part")[0].as_py() << 32
    split = [[x.tobytes() for x in np.split(values, starts[1:])][:len(found)] for values in (uses[own], codes)]
    return pa.table({"id": found, "uses": pa.array(split[0], pa.binary()), "shingles": pa.array(split[1], pa.binary())})


def sharing(packed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``texts`` (node, size) that share enough shingles with other owners to reach the least similarity.

    Counts stay packed by slice until they are added up, so a text has one row, however many ranges of codes there are.
    """
    shared = (packed.groupBy("part").applyInArrow(count_shared, "slice long, nodes binary, shared binary")
              .groupBy("slice").applyInArrow(total_shared, "node long, shared long")
              .groupBy("node").agg(F.max("shared").alias("shared")))  # copies in different slices have equal counts
    return texts.join(shared, "node").where(F.col("shared") >= F.col("size") * least - 1e-6).drop("shared")


def parts_of(texts: DataFrame) -> int:
    """Ranges of codes, each with about ``PART_SHINGLES`` shingles of the texts."""
    return (texts.agg(F.sum("size")).first()[0] or 0) // PART_SHINGLES + 1


def sharing_texts(texts: DataFrame, contents: DataFrame, least: float) -> DataFrame:
    """Contents that share enough shingles with other texts to be similar to one: id."""
    parts = parts_of(contents)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, numbers = WordCodes(), slice_numbers()
        for batch in batches:
            for piece in text_slices(batch, "body"):
                words = [codes.of(words_of(t)) for t in piece.column("body").to_pylist()]
                found = {node_of(xxhash.xxh3_128_digest(w.tobytes())): shingle_codes(w) for w in words}
                nodes = np.fromiter(found, np.int64, len(found))
                yield packed_shingles(next(numbers), nodes, nodes, list(found.values()), parts)

    return sharing(texts.select("body").mapInArrow(deal, PACKED), contents.select("id", "node", "size"), least).select("id")


def sharing_components(words: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Texts that share enough shingles with texts of other components to be similar to one: the rows of ``words``, and root.

    What only the copies of a text share with it doesn't count, so hardly any text is left.
    """
    rooted = cut_lineage(words.join(roots.withColumnRenamed("node", "id"), "id", "left")
                         .select(F.col("id").alias("node"), F.coalesce("root", "id").alias("root"), "size", "words"))
    parts = parts_of(rooted)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = slice_numbers()
        for batch in batches:
            if batch.num_rows:
                shingles = [stored_shingles(w.values.to_numpy()) for w in batch.column("words")]
                yield packed_shingles(next(numbers), batch.column("node").to_numpy(), batch.column("root").to_numpy(), shingles, parts)

    return sharing(rooted.select("node", "root", "words").mapInArrow(deal, PACKED), rooted, least).withColumnRenamed("node", "id")


def stored_shingles(words: np.ndarray) -> np.ndarray:
    """Shingle codes of a text's stored words."""
    return shingle_codes(words.view(np.uint32).astype(np.uint64))


def stored_words(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """Words of the given contents as codes, and their number of shingles, one row each."""
    def setup():
        codes = WordCodes()

        def compute(bodies: list) -> dict:
            words = [(codes.of(words_of(t)) >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in bodies]
            return {"words": words, "size": [len(stored_shingles(w)) for w in words]}

        return compute

    wanted = contents.select("id", F.col("doc").alias("of"), F.col("body_code").alias("of_code"))
    rows = texts.join(wanted, F.col("doc").eqNullSafe(F.col("of")) & (F.col("body_code") == F.col("of_code")))
    made = with_text_columns(rows.select("id", "body"), "body", setup,
                             "words array<int>, size int", ["id"])
    return cut_lineage(made.dropDuplicates(["id"]))


def verified_links(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts reach the least similarity, with it: a, b, similarity."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [similarity(x.values.to_numpy(), y.values.to_numpy(), least)
                      for x, y in zip(batch.column("words_a"), batch.column("words_b"))]
            made = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shares, pa.float64())],
                                              names=["a", "b", "similarity"])
            yield made.filter(pa.array([s > 0 for s in shares], pa.bool_()))

    both = (pairs.join(words.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a")
            .join(words.select(F.col("id").alias("b"), F.col("words").alias("words_b")), "b"))
    return both.select("a", "b", "words_a", "words_b").mapInArrow(verify, "a long, b long, similarity double")


def rarest_shingles(texts: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of every text, of which any similar text has at least one: id, root, size, shingle, place.

    A similar text shares at least ``least`` of this one's shingles, so it can't lack
    one more than the rest. Rareness is an exact count over the given texts; first of
    all come the shingles that no other component has. Only the rarest ones become rows.
    """
    parts = parts_of(texts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = slice_numbers()
        for batch in batches:
            if batch.num_rows:
                shingles = [occurrence_labelled(stored_shingles(w.values.to_numpy())) for w in batch.column("words")]
                yield packed_shingles(next(numbers), batch.column("id").to_numpy(), batch.column("root").to_numpy(), shingles, parts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (size, counted) in enumerate(zip(batch.column("size").to_pylist(), batch.column("counted").to_pylist())):
                uses, shingles = (np.frombuffer(b"".join(c[n] for c in counted), np.int64) for n in ("uses", "shingles"))
                order = np.lexsort((shingles, uses))
                places = np.arange(size - len(order), size)
                taken = places <= size - math.ceil(size * least - 1e-6)
                own = [pa.repeat(batch.column(n)[i], int(taken.sum())) for n in ("id", "root", "size")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(shingles[order][taken]), pa.array(places[taken])],
                                                 names=["id", "root", "size", "shingle", "place"])

    counted = (texts.select("id", "root", "words").mapInArrow(deal, PACKED).groupBy("part")
               .applyInArrow(count_uses, "id long, uses binary, shingles binary")
               .groupBy("id").agg(F.collect_list(F.struct("uses", "shingles")).alias("counted")))
    return (texts.select("id", "root", "size").join(counted, "id")
            .mapInArrow(choose, "id long, root long, size int, shingle long, place long"))


def shingle_pairs(texts: DataFrame, least: float) -> DataFrame:
    """All pairs of texts of different components that may share the least part of their shingles: a, b.

    Two texts of m and n shingles need ``least / (1 + least) * (m + n)`` common
    ones. The rarest common one then has at least as many places from it to the end
    in either text's order of rareness. Texts of one component never meet, however many
    they are.
    """
    placed = cut_lineage(rarest_shingles(texts, least))
    needed = 2 * least / (1 + least)
    # The shorter text of a pair (by id if equally long) has its common shingle among fewer places.
    short = placed.where(F.col("place") <= F.col("size") * (1 - needed) + 1e-6)
    a = short.select("shingle", F.col("root").alias("root_a"), F.col("id").alias("a"), F.col("size").alias("m"),
                     F.col("place").alias("i"))
    b = placed.select("shingle", F.col("root").alias("root_b"), F.col("id").alias("b"), F.col("size").alias("n"),
                      F.col("place").alias("j"))
    common = (F.col("m") + F.col("n")) * (needed / 2) - 1e-6
    return (a.join(b, "shingle")
            .where((F.col("root_a") != F.col("root_b")) & (F.struct("m", "a") < F.struct("n", "b"))
                   & (F.col("m") - F.col("i") >= common) & (F.col("n") - F.col("j") >= common))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def linked_contents(contents: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Component of every text that has a near-duplicate: node, root."""
    first = cut_lineage(candidate_pairs(contents.select("id", "node", F.explode("sketches").alias("sketch"))))
    shared = cut_lineage(sharing_texts(texts, contents, least))
    ends = first.select(F.col("a").alias("id")).unionAll(first.select("b")).unionAll(shared).distinct()
    words = stored_words(texts, contents.join(ends, "id", "left_semi"))
    links = cut_lineage(verified_links(first, words, least))
    roots = components(links)
    # No pair is aligned twice.
    apart = cut_lineage(sharing_components(words.join(shared, "id", "left_semi"), roots, least))
    pairs = cut_lineage(shingle_pairs(apart, least)
                        .join(first, ["a", "b"], "left_anti"))
    found = cut_lineage(verified_links(pairs, words, least))
    return roots if found.isEmpty() else components(links.unionByName(found))


def rooted_rows(texts: DataFrame, least: float) -> DataFrame:
    """Every row's doc and body_code with the number of its component of similar texts: root."""
    sketched = cut_lineage(sketch_documents(texts))
    contents = cut_lineage(sketched.groupBy("content").agg(
        F.min(F.struct("doc", "body_code")).alias("row"), F.any_value("node").alias("node"), F.any_value("size").alias("size"),
        F.any_value("sketches").alias("sketches"))
        .select(F.monotonically_increasing_id().alias("id"), "content", "row.*", "node", "size", "sketches"))
    roots = linked_contents(contents, texts, least).withColumnRenamed("node", "id")
    rooted = cut_lineage(contents.select("content", "id").join(roots, "id", "left")
                         .select("content", F.coalesce("root", "id").alias("root")))
    return cut_lineage(sketched.select("doc", "body_code", "content").join(rooted, "content").select("doc", "body_code", "root"))


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Class of every document: key, ``class_id`` (the class's least key) and ``class_size``.

    Documents are in one class if links of at least the given similarity join
    them. Letter case and white space don't count; null, empty and blank texts are
    copies of each other. Equal texts are compared once. Each input row has one row in
    the result, also if its key is null or repeated; ``class_id`` is null only if all
    keys of the class are. An empty table gives an empty result.
    """
    rooted = rooted_rows(keyed_texts(docs, key, text), least)
    # Stored, so that the join reads plain tables and can split a class with very many documents.
    classes = cut_lineage(rooted.groupBy("root").agg(F.min("doc").alias("class_id"), F.count("*").alias("class_size")))
    return rooted.join(classes, "root").select(F.col("doc").alias(key), "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all its columns: the one with the least key, then any of the rows that repeat it.

    Documents without a key stay only if no other one of their class has a key.
    Different texts with the same key are different documents.
    """
    rooted = rooted_rows(keyed_texts(docs, key, text), least)
    order = F.struct(F.col("doc").isNull().alias("lost"), "doc", "body_code")
    kept = cut_lineage(rooted.groupBy("root").agg(F.min(order).alias("row"))
                       .select(F.col("row.doc").alias("doc"), F.col("row.body_code").alias("body_code")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("doc"), F.xxhash64(text).alias("body_code"))
    found = rows.alias("r").join(kept.alias("k"), F.col("r.doc").eqNullSafe(F.col("k.doc"))
                                 & (F.col("r.body_code") == F.col("k.body_code")), "left_semi")
    return found.dropDuplicates(["doc", "body_code"]).select("row.*")
