"""Tells languages apart word by word, so that texts which switch between them are read right.

A linear-chain conditional random field labels the words of a text.  A word speaks for a
language through its letter n-grams (those at its ends are its affixes) and through its place
in a lexicon of frequent words; learned transitions say how readily a text changes from one
language to another.  The forward-backward algorithm gives each word's probabilities, and a
text's language is the one with the largest mean over its words.

Labelled texts are in one language each, so the field learns from sequences that join short
stretches of several texts.  Every partition trains a copy, and the copies are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of
from tidemark.session import ensure_checkpoint_dir

WORDS = re.compile(r"[^\W\d_]+")
#: Letter n-grams of these lengths share so many weights for each language.
ORDERS, BUCKETS = (1, 2, 3, 4), 1 << 16
#: A lexicon word makes up at least this share of the training words, so there are 50,000 at most.
LEXICON_SHARE = 2e-5
#: Training: stretches of 4 to 40 words are joined into sequences of this length.
SEQUENCE_WORDS, SEQUENCES_PER_STEP, EPOCHS, RATE = 64, 64, 3, 0.2
#: Words that are worked on at a time, unless a single text is longer.
SLICE_WORDS = 400_000
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    found = WORDS.findall(text.lower())
    # The pattern also takes characters such as superscript digits.
    return [word for word in found if word.isalpha() or any(map(str.isalpha, word))]


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word's place, n-gram's bucket) for all n-grams of all words, whose ends are marked."""
    letters = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    places, buckets, hashed = [], [], np.zeros(len(letters), np.uint64)
    for order in ORDERS:
        last = len(letters) - order + 1
        hashed = (hashed[:max(last, 0)] + letters[order - 1:] + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        inside = owner[:last] == owner[order - 1:]
        places.append(owner[:last][inside])
        buckets.append((hashed[inside] % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(places), np.concatenate(buckets)


class Field:
    """Weights of n-grams, lexicon and transitions for each of ``languages``."""

    def __init__(self, languages: list[str], lexicon: dict[str, np.ndarray], values: np.ndarray | None = None) -> None:
        self.languages, self.lexicon = languages, lexicon
        n = len(languages)
        self.sizes = [n * BUCKETS, n, n * n]
        if values is None:
            values = np.concatenate([np.zeros(n * BUCKETS), np.ones(n), np.eye(n).ravel()])
        self.values = values
        self.seen = np.full(len(values), 1e-2)

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(self.languages)
        ngram, lexicon, change = np.split(values, np.cumsum(self.sizes)[:-1])
        return ngram.reshape(n, BUCKETS), lexicon, change.reshape(n, n)

    def known(self, words: list[str]) -> np.ndarray:
        """What the lexicon says of each word, a row for each; zeros for other words."""
        nothing = np.zeros(len(self.languages))
        return np.array([self.lexicon.get(word, nothing) for word in words]).reshape(len(words), len(nothing))

    def evidence(self, words: list[str]) -> np.ndarray:
        """The score of every language for every word by itself."""
        place, bucket = ngrams(words)
        ngram, lexicon, _ = self.split(self.values)
        sums = [np.bincount(place, weights=weights[bucket], minlength=len(words)) for weights in ngram]
        return np.stack(sums, axis=1) + lexicon * self.known(words)

    def learn(self, words: list[str], which: np.ndarray, truth: np.ndarray) -> None:
        """One step on sequences of equal length: ``which`` of the words, and their languages."""
        sequences, steps = which.shape
        n = len(self.languages)
        place, bucket = ngrams(words)
        ngram, lexicon, change = self.split(self.values)
        known = self.known(words)
        single = np.stack([np.bincount(place, weights=weights[bucket], minlength=len(words)) for weights in ngram], axis=1)
        odds = _odds(single + lexicon * known)[which]
        move = np.exp(change - change.max())
        forward, backward = np.empty_like(odds), np.ones_like(odds)
        for t in range(steps):
            forward[:, t] = odds[:, t] * (forward[:, t - 1] @ move if t else 1)
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            backward[:, t] = (odds[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
        belief = forward * backward
        belief /= belief.sum(axis=2, keepdims=True)
        error = belief - np.eye(n)[truth]
        pairs = forward[:, :-1, :, None] * move * (odds * backward)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        real = np.bincount((truth[:, :-1] * n + truth[:, 1:]).ravel(), minlength=n * n)

        by_word = np.stack([np.bincount(which.ravel(), weights=error[:, :, y].ravel(), minlength=len(words))
                            for y in range(n)])
        slope = np.concatenate([
            *[np.bincount(bucket, weights=one[place], minlength=BUCKETS) for one in by_word],
            (by_word.T * known).sum(axis=0), pairs.sum(axis=(0, 1)).ravel() - real]) / sequences
        self.seen += slope**2
        self.values -= RATE * slope / np.sqrt(self.seen)

    def beliefs(self, texts: list[list[str]]) -> np.ndarray:
        """The mean probability of every language over the words of each text; none may be empty.

        All texts take each step together, the longest first, so that those still running
        are always the first rows.
        """
        lengths = np.array([len(words) for words in texts])
        order = np.argsort(-lengths, kind="stable")
        codes, different = pd.factorize(np.array([word for i in order for word in texts[i]], object))
        odds = _odds(self.evidence(list(different)))
        change = self.split(self.values)[2]
        move = np.exp(change - change.max())
        lengths = lengths[order]
        starts = np.cumsum(lengths) - lengths
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts with a word at each step
        forward = np.empty((len(codes), len(self.languages)))
        last = np.ones((len(texts), len(self.languages)))
        for t, n in enumerate(running.tolist()):
            at = starts[:n] + t
            last = odds[codes[at]] * (last[:n] @ move if t else last[:n])
            last /= last.sum(axis=1, keepdims=True)
            forward[at] = last
        total, after = np.zeros((len(texts), len(self.languages))), np.ones((len(texts), len(self.languages)))
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            at = starts[:n] + t
            belief = forward[at] * after[:n]
            total[:n] += belief / belief.sum(axis=1, keepdims=True)
            before = (odds[codes[at]] * after[:n]) @ move.T
            after[:n] = before / before.sum(axis=1, keepdims=True)
        found = np.empty_like(total)
        found[order] = total / lengths[:, None]
        return found


def _odds(scores: np.ndarray) -> np.ndarray:
    """Exponentials of the scores, of which the greatest in each row becomes 1 and none 0."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))


def _joined(texts: list[list[str]], labels: np.ndarray, chance: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """All words of the texts and their languages, in stretches that follow one another at random."""
    stretches = []
    for number, words in enumerate(texts):
        start = 0
        while start < len(words):
            end = start + int(chance.integers(4, 41))
            stretches.append((number, start, end))
            start = end
    chance.shuffle(stretches)
    parts = [texts[number][start:end] for number, start, end in stretches]
    return [word for part in parts for word in part], np.repeat(
        labels[[number for number, _, _ in stretches]], [len(part) for part in parts])


def _lexicon(sample: DataFrame, languages: list[str]) -> dict[str, np.ndarray]:
    """For each frequent word of the sample the logarithms of how much each language prefers it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(text) for text in batch["text"]]
            rows = pd.DataFrame({"lang": np.repeat(batch["lang"].to_numpy(object), list(map(len, words))),
                                 "word": [word for one in words for word in one]})
            if len(rows):
                yield rows.groupby(["lang", "word"]).size().rename("n").reset_index()

    counts = sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).checkpoint()
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    least = LEXICON_SHARE * sum(totals.values())
    frequent = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"),
                                          F.sum("n").alias("n")).where(F.col("n") >= max(least, 2)).collect()
    lexicon = {}
    for row in frequent:
        shares = np.log([(row["by"].get(lang, 0) + 0.5) / (totals.get(lang, 0) + 1) for lang in languages])
        lexicon[row["word"]] = shares - shares.mean()
    return lexicon


def fit(df: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id",
        max_rows: int = 1_000, seed: int = 3, partitions: int = 6) -> Field | None:
    """A field learned from about ``max_rows`` texts at most of each language.

    Texts are drawn by a hash of their id, so the result repeats.  Rows without a label or a
    text are left out; without any other there is no field.
    """
    known = df.select(F.col(label_column).cast("string").alias("lang"), F.col(text_column).alias("text"),
                      F.xxhash64(F.col(id_column), F.lit(seed)).alias("draw")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = dict(known.groupBy("lang").count().collect())
    languages = sorted(counts)
    if not languages:
        return None
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_rows / counts[lang]))])
    drawn = known.where(F.pmod("draw", F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    ensure_checkpoint_dir(df.sparkSession)
    sample = drawn.repartition(partitions, "draw").sortWithinPartitions("draw", "text").checkpoint()
    start = Field(languages, _lexicon(sample, languages))
    shared = df.sparkSession.sparkContext.broadcast(start)  # a few megabytes for each ten languages

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "lang": []}), *batches])
        texts = [words_of(text) for text in rows["text"]]
        labels = np.array([languages.index(lang) for lang in rows["lang"]], np.int64)
        field, chance = Field(languages, shared.value.lexicon), np.random.default_rng(seed)
        per_step, learned = SEQUENCES_PER_STEP * SEQUENCE_WORDS, 0
        for _ in range(EPOCHS):
            words, truth = _joined(texts, labels, chance)
            for begin in range(0, len(words), per_step):
                own, right = words[begin:begin + per_step], truth[begin:begin + per_step]
                length = min(SEQUENCE_WORDS, len(own))
                used = len(own) // length * length
                codes, different = pd.factorize(np.array(own[:used], object))
                field.learn(list(different), codes.reshape(-1, length), right[:used].reshape(-1, length))
                learned += used
        if learned:
            yield pd.DataFrame({"learned": [learned], "weights": [field.values.astype("<f8").tobytes()]})

    copies = sample.select("text", "lang").coalesce(partitions).mapInPandas(train, "learned long, weights binary").collect()
    if not copies:
        return None
    total = sum(row["learned"] for row in copies)
    values = sum(np.frombuffer(row["weights"], "<f8") * (row["learned"] / total) for row in copies)
    return Field(languages, start.lexicon, values)


def languages(df: DataFrame, field: Field | None, text_column: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the mean probability of that language over all words.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if
    there is no field.  Columns of those names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = shared.value
        for batch in batches:
            lang, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            places: list[int] = []
            texts: list[list[str]] = []
            held = 0

            def settle() -> None:
                found = field.beliefs(texts)
                best = found.argmax(axis=1)
                lang[places] = np.array(field.languages, object)[best]
                score[places] = np.minimum(found[np.arange(len(best)), best], 1)
                places.clear()
                texts.clear()

            # Texts of similar length go together, which saves steps.
            lengths = batch.str.len().to_numpy()
            for place in np.argsort(lengths, kind="stable").tolist() if field else ():
                words = words_of(batch.iloc[place])
                if words:
                    places.append(place)
                    texts.append(words)
                    held += len(words)
                if held > SLICE_WORDS:
                    settle()
                    held = 0
            if texts:
                settle()
            yield pd.DataFrame({"lang": lang, "score": score})

    found = df.withColumn("score", predict(text_of(text_column)))
    return found.withColumn("lang_pred", F.col("score.lang")).withColumn("score", F.col("score.score"))


def is_held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all ids, by checksum, whose languages are never learned from.  Null counts as empty."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    field = fit(docs.where(~is_held_out()))
    return languages(docs.select("doc_id", "text"), field).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
