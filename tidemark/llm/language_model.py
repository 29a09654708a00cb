"""Scores texts by how well each word fits between its neighbours.

All different words of the corpus are counted exactly and ranked by how frequent they are.
A word's rank gives it a path in a tree that has as many levels as the vocabulary needs:
frequent words end at the first level, the others lie deeper, each at a place of its own.  A
small network predicts the path, level by level, from the first branches of the two words
before it and the two after it, and the word's share of the corpus is mixed in.  The sum of the
conditional log-probabilities is the text's pseudo-likelihood.  Every partition trains a copy
of the network on its own texts, and the copies are averaged by the number of words that they
have seen.

The counts are a table that is joined to the texts.  For that, texts are laid together in
chunks, each of which lists its different words once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of, word_hashes
from tidemark.session import ensure_checkpoint_dir

#: Branches at the first level of the tree, of which some are single words, the others bands.
OWN, BANDS = 48, 16
FIRST = OWN + BANDS
#: Branches at each further level.
BRANCHES = 32
#: Stands for a level that a path doesn't reach, and for places outside the text.
NONE = FIRST
NEIGHBOURS = (-2, -1, 1, 2)
#: A row for each branch, with a 1 in its place: for neighbours, the first level and the others.
NEAR_MARKS, FIRST_MARKS, MARKS = (np.eye(n, dtype=np.float32) for n in (FIRST + 1, FIRST, BRANCHES))
#: Keeps exponentials within 32-bit numbers.
MOST_SCORE = np.float32(60)
HIDDEN = 16
#: The network learns from every word of all texts, in steps of this many words.
STEP_WORDS, RATE = 2048, 0.1
SCORE_WORDS = 1 << 12
#: The weight of a word's share of the corpus beside the network's prediction.
SHARE_WEIGHT = 0.1
#: A chunk ends with the text that reaches this many words.
CHUNK_WORDS = 1 << 20


class Tree:
    """The paths of ``size`` words, numbered from the most frequent one."""

    def __init__(self, size: int) -> None:
        self.edges = np.rint(OWN * (max(size, OWN) / OWN) ** (np.arange(BANDS + 1) / BANDS)).astype(np.int64)
        self.sizes = np.diff(self.edges)
        self.depths = np.array([next(d for d in range(17) if BRANCHES**d >= n) for n in self.sizes.tolist()])
        self.levels = 1 + int(self.depths.max())
        self.first = np.concatenate([np.arange(OWN) < size, self.sizes > 0])

    def paths(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The branch taken at each level, and how many branches there are to choose from."""
        taken = np.full((len(ranks), self.levels), NONE)
        open_to = np.full((len(ranks), self.levels), BRANCHES)
        band = np.searchsorted(self.edges, ranks, "right") - 1
        taken[:, 0] = np.where(band < 0, ranks, OWN + band)
        for level in range(1, self.levels):
            rows = np.flatnonzero((band >= 0) & (self.depths[band] >= level))
            within = ranks[rows] - self.edges[band[rows]]
            width = BRANCHES ** (self.depths[band[rows]] - level)
            taken[rows, level] = within // width % BRANCHES
            start = within - within % (width * BRANCHES)
            open_to[rows, level] = np.minimum(-((start - self.sizes[band[rows]]) // width), BRANCHES)
        return taken, open_to


class Network:
    """Probabilities of a word's path from the paths around it."""

    def __init__(self, tree: Tree, values: np.ndarray | None = None) -> None:
        self.tree, levels = tree, tree.levels
        shapes = [(len(NEIGHBOURS), FIRST + 1, HIDDEN), (levels, FIRST, HIDDEN), (levels, HIDDEN),
                  (levels, HIDDEN + 1, FIRST)]  # levels after the first use a part of the places
        sizes = [int(np.prod(shape)) for shape in shapes]
        if values is None:
            values = np.random.default_rng(5).normal(0, 0.1, sum(sizes))
        self.values = values.astype(np.float32)
        self.shapes, self.cuts = shapes, np.cumsum(sizes)[:-1]
        self.parts = self.split(self.values)
        self.seen = np.full(len(self.values), 1e-2, np.float32)

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        return [part.reshape(shape) for part, shape in zip(np.split(values, self.cuts), self.shapes)]

    def descend(self, around: np.ndarray, taken: np.ndarray,
                open_to: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Level by level, for the words whose paths reach it, which come first:

        the hidden layer with a 1 beside it, the taken branch's score, the exponentials of all scores, and their sum.
        """
        embedded, above, bias, output = self.parts
        context = sum(np.take(table, near, axis=0) for table, near in zip(embedded, around))
        for level, n in enumerate(np.count_nonzero(taken != NONE, axis=0).tolist()):
            if level:
                context = context[:n] + np.take(above[level - 1], taken[:n, level - 1], axis=0)
            hidden = np.ones((n, HIDDEN + 1), np.float32)
            hidden[:, :HIDDEN] = np.tanh(context + bias[level])
            odds = hidden @ output[level, :, :BRANCHES if level else FIRST]
            np.clip(odds, -MOST_SCORE, MOST_SCORE, out=odds)
            score = odds[np.arange(n), taken[:n, level]]
            np.exp(odds, out=odds)
            if level:  # only the last node of a level has fewer branches
                fewer = np.flatnonzero(open_to[:n, level] < BRANCHES)
                odds[fewer] *= np.arange(BRANCHES) < open_to[fewer, level, None]
            elif not self.tree.first.all():
                odds *= self.tree.first
            yield hidden, score, odds, odds @ np.ones(odds.shape[1], np.float32)

    def learn(self, around: np.ndarray, taken: np.ndarray, open_to: np.ndarray) -> None:
        """One step over words with the longest paths first; ``around`` has their neighbours' first branches."""
        output, slope = self.parts[-1], np.zeros_like(self.values)
        by_neighbour, by_above, by_bias, by_output = self.split(slope)
        share, back = np.float32(1 / len(taken)), []
        for level, (hidden, _, error, total) in enumerate(self.descend(around, taken, open_to)):
            error *= (share / total)[:, None]
            error[np.arange(len(error)), taken[:len(error), level]] -= share
            width = error.shape[1]
            by_output[level, :, :width] = hidden.T @ error
            hidden = hidden[:, :HIDDEN]
            back.append((error @ output[level, :HIDDEN, :width].T) * (1 - hidden * hidden))
            by_bias[level] = back[-1].sum(axis=0)
        for level in range(len(back) - 1, 0, -1):  # a branch answers for all levels below it
            deeper, marks = back[level], MARKS if level > 1 else FIRST_MARKS
            by_above[level - 1, :len(marks)] = np.take(marks, taken[:len(deeper), level - 1], axis=0).T @ deeper
            back[level - 1][:len(deeper)] += deeper
        for part, near in zip(by_neighbour, around):
            part[:] = np.take(NEAR_MARKS, near, axis=0).T @ back[0]
        self.seen += slope**2
        self.values -= RATE * slope / np.sqrt(self.seen)

    def log_probability(self, around: np.ndarray, words: np.ndarray, taken: np.ndarray,
                        open_to: np.ndarray) -> np.ndarray:
        """That of each of ``words`` between its neighbours; all are rows of ``taken``."""
        first, result = taken[:, 0].copy(), np.zeros(len(words))
        for places in _steps(np.arange(len(words)), words, taken, SCORE_WORDS):
            own = words[places]
            for _, score, _, total in self.descend(first[around[:, places]], taken[own], open_to[own]):
                result[places[:len(score)]] += score - np.log(total)
        return result


def _steps(places: np.ndarray, words: np.ndarray, taken: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """``places`` in steps of ``size``, in each of which the words with the longest paths come first."""
    shortness = np.count_nonzero(taken == NONE, axis=1).astype(np.int8)[words]
    for start in range(0, len(places), size):
        step = places[start:start + size]
        yield step[np.argsort(shortness[step], kind="stable")]


def _around(words: np.ndarray, owner: np.ndarray, outside: int) -> np.ndarray:
    """The word at each neighbouring place of every word; past the ends of a text, ``outside``."""
    rows = np.full((len(NEIGHBOURS), len(words)), outside, np.int32)
    for row, shift in zip(rows, NEIGHBOURS):
        here, there = (slice(None, -shift), slice(shift, None)) if shift > 0 else (
            slice(-shift, None), slice(None, shift))
        row[here] = np.where(owner[here] == owner[there], words[there], outside)
    return rows


def _one_row(*columns) -> list[pa.Array]:
    """Each column's values as the single list of an array."""
    return [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in columns]


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, kind: type, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_py(), n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def in_chunks(texts: DataFrame) -> DataFrame:
    """Chunks of the texts (id, ``words``).

    (``ids``, ``lengths``, ``places``: for each word its place in ``words``, compressed;
    ``words``: the different ones, ``counts``: how often each occurs).
    """
    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy().astype(np.int64)
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            cuts = np.flatnonzero(np.diff((ends - lengths) // CHUNK_WORDS)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if first == last:
                    continue
                own = flat[ends[first] - lengths[first]:ends[last - 1]]
                words, places, counts = np.unique(own, return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")  # small numbers compress better
                moved = np.empty(len(order), np.int32)
                moved[order] = np.arange(len(order))
                packed = _packed(moved[places])
                ids, sizes, words, counts = _one_row(batch.column(0)[first:last], pa.array(lengths[first:last]),
                                                     pa.array(words[order]), pa.array(counts[order], pa.int32()))
                yield pa.RecordBatch.from_arrays([ids, sizes, pa.array([packed], pa.binary()), words, counts],
                                                 names=["ids", "lengths", "places", "words", "counts"])

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(lay, f"ids array<{kind}>, lengths array<long>, places binary, "
                                 "words array<long>, counts array<int>")


def ranked_words(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """(``word``, ``n``, ``rank`` from 0, the most frequent first), how many words, and the sum of ``n``.

    Each task sorts a range of the words; only the sizes of the ranges are gathered.
    """
    order = F.desc("n"), F.col("word")
    dealt = (counts.repartitionByRange(*order).sortWithinPartitions(*order)
             .select("word", "n", F.monotonically_increasing_id().alias("at")).checkpoint())
    part = F.shiftright("at", 33)
    parts = sorted(dealt.groupBy(part.alias("part")).agg(F.count("*"), F.sum("n")).collect())
    before = [0, *accumulate(row[1] for row in parts)]
    starts = dealt.sparkSession.createDataFrame(
        [(row[0], start) for row, start in zip(parts, before)], "part long, start long")
    ranked = dealt.join(F.broadcast(starts), part == F.col("part")).select(
        "word", "n", (F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("rank"))
    return ranked, before[-1], sum(row[2] for row in parts)


def with_found(chunks: DataFrame) -> DataFrame:
    """Chunks (``ids``, ``lengths``, ``places``, ``found``: rank and count of each word) with all numbers compressed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = batch.column("found")[row].values
                if found is None:  # a chunk without a word
                    ranks = counts = np.array([], np.int64)
                else:
                    ranks, counts = (found.field(name).to_numpy() for name in ("rank", "n"))
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(name).slice(row, 1) for name in ("ids", "lengths", "places")],
                    pa.array([len(ranks)], pa.int64()), pa.array([_packed(ranks)]), pa.array([_packed(counts)])],
                    names=["ids", "lengths", "places", "different", "ranks", "counts"])

    kept = ", ".join(f"{name} {chunks.schema[name].dataType.simpleString()}" for name in ("ids", "lengths", "places"))
    return chunks.mapInArrow(pack, f"{kept}, different long, ranks binary, counts binary")


def _read(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(ids, lengths, words as places in the next two, ranks, counts) of each chunk in a batch."""
    for row in range(batch.num_rows):
        ids, lengths, places, different, ranks, counts = (batch.column(name)[row] for name in (
            "ids", "lengths", "places", "different", "ranks", "counts"))
        lengths, different = lengths.values.to_numpy(), different.as_py()
        yield (ids.values, lengths, _unpacked(places, np.int32, int(lengths.sum())),
               _unpacked(ranks, np.int64, different), _unpacked(counts, np.int64, different))


def _paths(tree: Tree, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The paths of a chunk's words and, last, of the places outside a text."""
    taken, open_to = tree.paths(ranks)
    return (np.concatenate([taken, np.full((1, tree.levels), NONE)]),
            np.concatenate([open_to, np.full((1, tree.levels), BRANCHES)]))


def train(chunks: DataFrame, tree: Tree) -> Network:
    """The average of the networks that the partitions of ``chunks`` train."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, learned = Network(tree), 0
        for batch in batches:
            for _, lengths, words, ranks, _ in _read(batch):
                taken, open_to = _paths(tree, ranks)
                around = _around(words, np.repeat(np.arange(len(lengths)), lengths), len(ranks))
                first = taken[:, 0].copy()
                targets = np.random.default_rng(len(words)).permutation(len(words))
                for step in _steps(targets, words, taken, STEP_WORDS):
                    network.learn(first[around[:, step]], taken[words[step]], open_to[words[step]])
                learned += len(words)
        if learned:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(network.values), dtype=np.int32)),
                pa.array(network.values * np.float64(learned)), pa.array(np.full(len(network.values), float(learned)))],
                names=["place", "value", "weight"])

    averaged = chunks.mapInArrow(learn, "place int, value double, weight double").groupBy("place").agg(
        (F.sum("value") / F.sum("weight")).alias("value")).collect()
    values = Network(tree).values
    for row in averaged:
        values[row["place"]] = row["value"]
    return Network(tree, values)


def pseudo_likelihood(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``n_words``, ``log_likelihood``, ``per_word``), one row per input row.

    ``log_likelihood`` sums over all words of the text, ``per_word`` is its mean: higher for
    texts that are more like the corpus.  Null and empty texts have no words, a sum of 0 and a
    null mean.  Repeated rows are scored each and count each in the corpus.
    """
    ensure_checkpoint_dir(df.sparkSession)
    texts = df.select(F.col(id_column), word_hashes(text_of(text_column)).alias("words"))
    chunks = in_chunks(texts).withColumn("chunk", F.monotonically_increasing_id()).checkpoint()
    counts = (chunks.select(F.inline(F.arrays_zip("words", "counts"))).groupBy(F.col("words").alias("word"))
              .agg(F.sum("counts").alias("n")))
    ranked, size, total = ranked_words(counts)
    found = (chunks.select("chunk", F.posexplode("words").alias("place", "word")).join(ranked, "word")
             .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("place", "rank", "n"))).alias("found")))
    numbered = with_found(chunks.select("chunk", "ids", "lengths", "places").join(found, "chunk", "left")).checkpoint()
    tree = Tree(size)
    model = df.sparkSession.sparkContext.broadcast(train(numbered, tree))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in batches:
            for ids, lengths, words, ranks, counts in _read(batch):
                owner = np.repeat(np.arange(len(lengths)), lengths)
                fit = network.log_probability(_around(words, owner, len(ranks)), words, *_paths(tree, ranks))
                share = np.log(SHARE_WEIGHT * counts / max(total, 1))
                fit = np.logaddexp(fit + np.log(1 - SHARE_WEIGHT), share[words])
                sums = np.bincount(owner, weights=fit, minlength=len(lengths))
                mean = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
                yield pa.RecordBatch.from_arrays([ids, pa.array(lengths), pa.array(sums, pa.float64()), mean],
                                                 names=[id_column, "n_words", "log_likelihood", "per_word"])

    kind = df.schema[id_column].dataType.simpleString()
    return numbered.mapInArrow(score, f"`{id_column}` {kind}, n_words long, log_likelihood double, per_word double")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model of the whole corpus."""
    return pseudo_likelihood(read_table(spark, root, "documents"))
