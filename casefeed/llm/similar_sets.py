"""Join documents by the Jaccard similarity of their word n-grams, by vertical partitioning.

The global order of n-grams is cut into fragments. Each fragment sees its part of every
document and finds, alone, which n-grams several different texts share. Counts from
the fragments are summed per document, and only documents that share enough
n-grams to have a partner at all go on. Candidate pairs among those get their partial
overlaps counted fragment by fragment and summed per pair.

Exact copies are one text from the start. Within a group of near copies, each text is first
held against the most central one it has n-grams in common with, and the groups so
found are held against each other by their most central texts; only texts that this
leaves in different groups are compared with each other: pair by pair where few share an n-gram,
and in blocks, whose overlaps one task counts at once, where many do. A block gives as many
links as connect what it finds, so no link between groups is lost and none is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefeed.llm.joins import measured, without_ids
from casefeed.llm.words import find_words, mix, shingle_hashes, text_slices
from casefeed.operators.components import connected_components
from casefeed.session import settle

WIDTH = 5
#: Least similarity in percent.
SIMILAR = 75
#: N-grams in this many texts or more are put last in the order that candidates are drawn from.
_FREQUENT = 50
#: Most of those kept in memory, the most frequent first; it only affects speed.
_MOST_FREQUENT = 500_000
#: Texts that are compared in blocks of about this size where more of them share an n-gram.
_BLOCK = 32
#: Bytes of text whose n-grams make one fragment, at most.
_FRAGMENT_BYTES = 48 << 20
#: Bytes of text whose words are found at a time, and n-grams that are then dealt together.
_SLICE_BYTES = 1 << 20
_DEALT = 3 << 18
#: Parts in which the overlap of a pair is counted.
_PARTS = 4
_BITS = 24

# What a row of the fragments' table holds in its columns a, b and c.
_SINGLE, _SEVERAL, _SHARED, _MEMBER, _COUNT, _COMMON = range(6)
_LISTS = "a array<long>, b array<long>, c array<long>"


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of (one or two numbers, then lists a, b and c) as an Arrow batch."""
    columns = list(zip(*rows)) or [[]] * len(names)
    types = [pa.int32()] * (len(names) - 3) + [pa.list_(pa.int64())] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return starts, np.diff(starts, append=len(values))


class _Once:
    """Gathers pairs of a text and an n-gram, keeping each once however many copies of a text bring it."""

    def __init__(self) -> None:
        self.owner = self.grams = np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n = 0

    def add(self, owner: np.ndarray, grams: np.ndarray) -> None:
        self._waiting.append((owner.copy(), grams.copy()))
        self._n += len(owner)
        if self._n > max(1 << 22, len(self.owner)):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs, in order of the n-grams."""
        owner, grams = (np.concatenate(x) for x in zip((self.owner, self.grams), *self._waiting))
        self._waiting, self._n = [], 0
        order = np.argsort(grams, kind="stable")
        owner, grams = owner[order], grams[order]
        equal = grams[1:] == grams[:-1]
        among = np.flatnonzero(np.append(equal, False) | np.append(False, equal)) if len(grams) else order
        owner[among] = owner[among][np.lexsort((owner[among], grams[among]))]
        new = np.append(True, ~equal | (owner[1:] != owner[:-1]))[: len(grams)]
        self.owner, self.grams = owner[new], grams[new]
        return self.owner, self.grams


def _cut(fragments: int):
    """Task function: n-grams of documents, dealt to the fragments of the global order."""
    names = ["fragment", "kind", "a", "b", "c"]
    edges = np.array([k * 2**64 // fragments for k in range(1, fragments)], dtype=np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, n = batch.column(0).to_pylist(), [], 0
            for _, data, offsets in text_slices(batch.column(1), _SLICE_BYTES):
                hashes, bounds = shingle_hashes(find_words(data, offsets), WIDTH)
                sets += [np.unique(hashes[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                n += len(hashes)
                if n >= _DEALT:
                    yield _batch(deal(ids[: len(sets)], sets), names)
                    ids, sets, n = ids[len(sets) :], [], 0
            if sets:
                yield _batch(deal(ids, sets), names)

    def deal(ids: list, sets: list[np.ndarray]) -> list[tuple]:
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        # The sum of remixed hashes stands for the whole set; 0 is kept for the empty one.
        marks = [int(mix(s + np.uint64(len(s))).sum()) | 1 if len(s) else 0 for s in sets]
        marks = np.array(marks, dtype=np.uint64).astype(np.int64)
        home = int(sizes.sum()) % fragments
        rows = [(home, _MEMBER, ids, marks, sizes)]

        _, distinct = np.unique(marks, return_index=True)
        distinct = distinct[sizes[distinct] > 0]
        if not len(distinct):
            return rows
        grams = np.concatenate([sets[i] for i in distinct])
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], np.repeat(marks[distinct], sizes[distinct])[order]
        starts, lengths = _runs(grams)
        several = np.repeat(lengths > 1, lengths)
        if several.any():  # known to be shared already; each such n-gram is passed on once only
            rows.append((home, _SHARED, owner[several], grams[several].astype(np.int64), None))
        for kind, part, more in (
            (_SINGLE, grams[~several], owner[~several]),
            (_SEVERAL, grams[starts[lengths > 1]], lengths[lengths > 1]),
        ):
            at = np.concatenate([[0], np.searchsorted(part, edges), [len(part)]])
            for f in np.flatnonzero(np.diff(at)):
                here = slice(at[f], at[f + 1])
                # Equal owners side by side compress well.
                by = np.argsort(more[here], kind="stable")
                rows.append((f, kind, more[here][by], part[here][by].astype(np.int64), None))
        return rows

    return cut


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over whole fragments: which n-grams have several owners, and how many each owner shares."""
    names = ["kind", "a", "b", "c"]
    single = _Once()
    several: list[tuple[np.ndarray, np.ndarray]] = []

    def shared(owner: np.ndarray, grams: np.ndarray) -> list[tuple]:
        marks, counts = np.unique(owner, return_counts=True)
        return [(_SHARED, owner, grams, None), (_COUNT, marks, None, counts)] if len(owner) else []

    for batch in batches:
        kinds = batch.column(1).to_pylist()
        for i, kind in enumerate(kinds):
            a, b, c = (batch.column(k)[i].values for k in (2, 3, 4))
            if kind == _MEMBER:
                yield _batch([(kind, a.to_pylist(), b.to_numpy(), c.to_numpy())], names)
            elif kind == _SHARED:
                yield _batch(shared(a.to_numpy(), b.to_numpy()), names)
            elif kind == _SINGLE:
                single.add(a.to_numpy(), b.to_numpy())
            else:
                several.append((a.to_numpy().copy(), b.to_numpy().copy()))
    join = lambda lists: [np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*lists) if lists else ([], []))]
    owner, grams = single.merged()
    times, more = join(several)
    more, where = np.unique(more, return_inverse=True)
    times = np.bincount(where, times, len(more)).astype(np.int64)
    starts, lengths = _runs(grams)
    if len(starts):
        differ = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        if len(more):
            at = np.minimum(np.searchsorted(more, grams[starts]), len(more) - 1)
            known = more[at] == grams[starts]
            times[at[known]] += lengths[known]
            differ |= known
        else:
            known = np.zeros(len(starts), dtype=bool)
        keep = np.repeat(differ, lengths)
        yield _batch(shared(owner[keep], grams[keep]), names)
        frequent = ~known & (lengths >= _FREQUENT)
        more, times = np.concatenate([more, grams[starts[frequent]]]), np.concatenate([times, lengths[frequent]])
    common = times >= _FREQUENT
    if common.any():
        yield _batch([(_COMMON, None, more[common], times[common])], names)


def _rows(table: DataFrame, kind: int, columns: dict[str, str]) -> DataFrame:
    """Rows held in the lists of one kind."""
    lists = F.arrays_zip(*(F.col(c).alias(name) for c, name in columns.items()))
    return table.where(F.col("kind") == kind).select(F.inline(lists)).toDF(*columns.values())


def _joined(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The lists of a batch's two columns, each joined to one array."""
    return [np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in batch.column(k))]) for k in (0, 1)]


def _by_home(owner: np.ndarray, values: np.ndarray, fragments: int) -> pa.RecordBatch:
    """Owners and their values as one pair of lists for each task that gathers them."""
    home = owner % fragments
    order = np.lexsort((owner, home))
    starts, lengths = _runs(home[order])
    rows = [(home[order[i]], owner[order[i : i + n]], values[order[i : i + n]], None) for i, n in zip(starts, lengths)]
    return _batch(rows, ["home", "a", "b", "c"])


def _shared_counts(table: DataFrame, fragments: int) -> DataFrame:
    """(mark, shared): the fragments' counts of shared n-grams, summed per text.

    They travel as lists, so the rows do not multiply with the number of fragments.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _by_home(*_joined(batch), fragments)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sums = np.zeros(0, np.int64)
        for batch in batches:
            owner, counts = _joined(batch.select(["a", "b"]))
            marks, where = np.unique(np.concatenate([marks, owner]), return_inverse=True)
            sums = np.bincount(where, np.concatenate([sums, counts]), len(marks)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(sums)], ["mark", "shared"])

    parts = table.where(F.col("kind") == _COUNT).select("a", "c").mapInArrow(deal, f"home int, {_LISTS}")
    return parts.repartitionById(fragments, F.col("home")).mapInArrow(total, "mark long, shared long")


def _survivors(table: DataFrame, texts: DataFrame, fragments: int) -> DataFrame:
    """(mark, n, grams) of texts that share enough n-grams with others to be similar to one; grams are the shared ones."""
    shared = _shared_counts(table, fragments)
    able = settle(texts.join(shared, "mark").where(F.col("shared") * 100 >= F.col("n") * SIMILAR).select("mark", "n"))
    low = able.select(F.col("mark").bitwiseAND((2 << _BITS) - 1).cast("int").alias("v")).distinct().toArrow()["v"]
    bits = np.zeros(2 << _BITS, dtype=bool)
    bits[low.to_numpy()] = True
    passing = table.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(passing.value).view(bool)
        for batch in batches:
            owner, grams = _joined(batch)
            keep = bits[owner & ((2 << _BITS) - 1)]
            yield _by_home(owner[keep], grams[keep], fragments)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = _Once()
        for batch in batches:
            gathered.add(*_joined(batch.select(["a", "b"])))
        owner, grams = gathered.merged()
        if len(owner):
            order = np.argsort(owner, kind="stable")
            owner, grams = owner[order], grams[order]
            starts, lengths = _runs(owner)
            for i in range(0, len(starts), 1000):
                sets = [grams[a : a + n] for a, n in zip(starts[i : i + 1000], lengths[i : i + 1000])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[starts[i : i + 1000]]), pa.array(sets, pa.list_(pa.int64()))], ["mark", "grams"]
                )

    parts = table.where(F.col("kind") == _SHARED).select("a", "b").mapInArrow(gather, f"home int, {_LISTS}")
    whole = parts.repartitionById(fragments, F.col("home")).mapInArrow(assemble, "mark long, grams array<long>")
    return settle(whole.join(able, "mark").where(F.size("grams") * 100 >= F.col("n") * SIMILAR).select("mark", "n", "grams"))


def _prefixes(sets: DataFrame, common: DataFrame) -> DataFrame:
    """(gram, mark, n, rest, share): the first n-grams of each text, one of which any similar text must also have.

    ``rest`` counts the text's shared n-grams from this one on, so it bounds the
    overlap with a text that this is the first common n-gram with.

    Frequent n-grams come last in the order, so a passage that many texts quote does not make them candidates.
    """
    top = common.orderBy(F.desc("times"), "gram").limit(_MOST_FREQUENT).toArrow().sort_by("gram")
    shared = sets.sparkSession.sparkContext.broadcast((top["gram"].to_numpy(), top["times"].to_numpy()))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        for batch in batches:
            mark, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            grams, rest, share = [], [], []
            for i in range(len(mark)):
                own = batch.column(2)[i].values.to_numpy()
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                rank = np.where(known[at] == own, times[at], 0) if len(known) else np.zeros(len(own))
                own = own[np.lexsort((own, rank))]
                grams.append(own[: len(own) - -(-int(n[i]) * SIMILAR // 100) + 1])
                rest.append(len(own) - np.arange(len(grams[-1])))
                share.append(len(own) / n[i])
            sizes = [len(g) for g in grams]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(0, np.int64), *grams])),
                    pa.array(np.repeat(mark, sizes)),
                    pa.array(np.repeat(n, sizes)),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *rest])),
                    pa.array(np.repeat(np.array(share, float), sizes)),
                ],
                ["gram", "mark", "n", "rest", "share"],
            )

    return sets.mapInArrow(first, "gram long, mark long, n long, rest long, share double")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts whose overlap, counted in parts and summed, makes them similar."""
    pairs = settle(pairs)
    needed = measured(pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct())
    parts = sets.join(needed, "mark", "left_semi").select("mark", "n", "grams", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    parts = parts.withColumn("grams", F.expr(f"filter(grams, g -> pmod(g, {_PARTS}) = part)"))
    left = parts.select(F.col("mark").alias("a"), F.col("n").alias("n_a"), "part", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("mark").alias("b"), F.col("n").alias("n_b"), "part", F.col("grams").alias("grams_b"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "part"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("both"))
        .where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * SIMILAR)
        .select("a", "b")
    )


def _overlaps(a: pa.StructArray, b: pa.StructArray) -> np.ndarray:
    """How many n-grams each text of one block shares with each of another."""
    grams, owner = [], []
    for block in (a, b):
        lists = block.field("grams")
        grams.append(lists.flatten().to_numpy())
        owner.append(np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy()))
    common = np.intersect1d(*grams)
    both = np.zeros((len(a), len(b)), dtype=np.int64)
    for start in range(0, len(common), 1 << 14):
        part = common[start : start + (1 << 14)]
        holds = []
        for size, g, o in zip(both.shape, grams, owner):
            at = np.minimum(np.searchsorted(part, g), len(part) - 1)
            known = part[at] == g
            holds.append(np.zeros((size, len(part)), dtype=np.float32))
            holds[-1][o[known], at[known]] = 1
        both += (holds[0] @ holds[1].T).astype(np.int64)
    return both


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over pairs of blocks: links that connect the texts which similar pairs connect."""
    for batch in batches:
        links: list[tuple[np.ndarray, np.ndarray]] = []
        for row in range(len(batch)):
            a, b = (batch.column(k)[row].values for k in (0, 1))
            both = _overlaps(a, b)
            sizes = a.field("n").to_numpy()[:, None] + b.field("n").to_numpy()
            similar = both * 100 >= (sizes - both) * SIMILAR
            # Each text takes the least label among its partners until nothing changes.
            left, right, none = np.arange(len(a)), np.full(len(b), len(a)), len(a)
            while True:
                lower = np.where(similar, left[:, None], none).min(axis=0)
                left_lower = np.minimum(left, np.where(similar, lower, none).min(axis=1))
                if (lower == right).all() and (left_lower == left).all():
                    break
                left, right = left_lower, lower
            first, second = a.field("mark").to_numpy(), b.field("mark").to_numpy()
            found = right < none
            links += [(first, first[left]), (second[found], first[right[found]])]
        ends = [np.concatenate(x) for x in zip(*links)] if links else [np.zeros(0, np.int64)] * 2
        keep = ends[0] != ends[1]
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in ends], ["a", "b"])


def _links_in_blocks(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the texts that have one of the frequent n-grams (gram, mark, texts) in common.

    Texts are put in blocks by their most frequent n-gram, and blocks that have an n-gram in common
    are compared whole.
    """
    key = shared.groupBy("mark").agg(F.max(F.struct("texts", "gram")).alias("key"))
    slot = F.pmod(F.xxhash64("mark"), F.ceil(F.col("key.texts") / _BLOCK))
    placed = settle(key.select("mark", F.xxhash64("key.gram", slot).alias("block")))
    blocks = sets.join(placed, "mark").groupBy("block").agg(F.collect_list(F.struct("mark", "n", "grams")).alias("texts"))
    met = shared.join(placed, "mark").select("gram", "block").distinct()
    pairs = met.toDF("gram", "a").join(met.toDF("gram", "b"), "gram").where("a <= b").select("a", "b").distinct()
    blocks = settle(blocks)
    compared = pairs.join(blocks.toDF("a", "texts_a"), "a").join(blocks.toDF("b", "texts_b"), "b")
    return compared.select("texts_a", "texts_b").mapInArrow(_compare_blocks, "a long, b long")


def _links(sets: DataFrame, common: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts, enough of them to connect all that are connected."""
    first = settle(_prefixes(sets, common))
    centres = first.groupBy("gram").agg(F.max(F.struct("share", "mark")).alias("centre"), F.count("*").alias("texts"))
    near = (
        first.join(centres.where("texts > 1"), "gram")
        .where(F.col("mark") != F.col("centre.mark"))
        .groupBy("mark", F.col("centre.mark").alias("centre"))
        .agg(F.count("*").alias("times"), F.max("centre.share").alias("share"))
        .groupBy("mark")
        .agg(F.max(F.struct("share", "times", "centre")).alias("best"))
        .select(F.col("mark").alias("a"), F.col("best.centre").alias("b"))
    )
    links = settle(_similar(near, sets))
    for last in (False, True):
        roots = connected_components(links).toDF("mark", "root")
        grouped = first.join(roots, "mark", "left").withColumn("group", F.coalesce("root", "mark"))
        split = grouped.groupBy("gram").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("share", "mark", "group")).alias("centre")
        )
        open_ = settle(grouped.join(split.where("low <> high"), "gram").select("gram", "mark", "n", "rest", "share", "group", "centre"))
        if last:
            break
        # The most central text of each group is held against the most central one of all.
        near = (
            open_.where(F.col("group") != F.col("centre.group"))
            .groupBy("gram", "group", F.col("centre.mark").alias("b"))
            .agg(F.max(F.struct("share", "mark")).alias("best"))
            .select(F.col("best.mark").alias("a"), "b")
            .distinct()
        )
        links = settle(links.unionAll(_similar(near, sets)))
    times = open_.groupBy("gram").agg(F.count("*").alias("texts"))
    open_ = open_.join(times, "gram")
    links = links.unionAll(_links_in_blocks(open_.where(F.col("texts") > _BLOCK), sets))
    open_ = open_.where(F.col("texts") <= _BLOCK)
    # What is left of the smaller text must do for a partner of its own size at least.
    one = open_.select("gram", "mark", "n", "rest", "group").where(F.col("rest") * (100 + SIMILAR) >= F.col("n") * 2 * SIMILAR)
    two = open_.select("gram", "mark", "n", "rest", "group").toDF("gram", "mark_b", "n_b", "rest_b", "group_b")
    larger = (F.col("n") < F.col("n_b")) | ((F.col("n") == F.col("n_b")) & (F.col("mark") < F.col("mark_b")))
    enough = F.least("rest", "rest_b") * (100 + SIMILAR) >= (F.col("n") + F.col("n_b")) * SIMILAR
    pairs = (
        one.join(two, "gram")
        .where(larger & enough & (F.col("group") != F.col("group_b")))
        .select(F.col("mark").alias("a"), F.col("mark_b").alias("b"))
        .distinct()
    )
    return links.unionAll(_similar(pairs, sets))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Documents link when the Jaccard similarity of their distinct five-word n-grams
    (lower-cased, split at white space) is 0.75 or more; component_id is the smallest
    doc_id reachable by links. A text under five words is one n-gram. Null and
    empty texts have none and link with nothing. Rows may repeat; a row without
    doc_id keeps a null id and is named by others' ids only. Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _FRAGMENT_BYTES)
    dealt = texts.mapInArrow(_cut(fragments), f"fragment int, kind int, {_LISTS}")
    table = settle(dealt.repartitionById(fragments, F.col("fragment")).mapInArrow(_count_shared, f"kind int, {_LISTS}"))
    members = _rows(table, _MEMBER, {"a": "doc_id", "b": "mark", "c": "n_shingles"})
    distinct = members.where("mark <> 0").groupBy("mark").agg(F.max("n_shingles").alias("n"), F.min("doc_id").alias("least"))
    sets = _survivors(table, distinct, fragments)
    roots = connected_components(_links(sets, _rows(table, _COMMON, {"b": "gram", "c": "times"})))
    named = distinct.join(roots, distinct["mark"] == roots["node"], "left").select(
        "mark", "least", F.coalesce("root", "mark").alias("root")
    )
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return members.join(named.join(names, "root").select("mark", "component_id"), "mark", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the smallest doc_id. Rows without doc_id stay."""
    return without_ids(docs, similar_groups(docs).where("component_id <> doc_id").select("doc_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
