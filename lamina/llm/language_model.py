"""Language-model scores: a Katz backoff model of word pairs.

Pair counts are discounted by Good-Turing; what that frees is given to unseen
pairs in proportion to the frequency of the second word, with a weight for each
first word that makes its probabilities sum to exactly one.

Texts are first coded in blocks of some million words.  There are about as many
different pairs as words, so a pair never becomes a row: every block sends sorted
slices of its pair hashes to the partition that counts that range of hashes, and
gets a count back for each.  Ranges become more as blocks do, and a frequent pair
is one entry per block, so no partition grows with the corpus.  The table by word
(counts, backoff weights) is an ordinary table, joined by word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.shingles import combined, word_hashes
from lamina.llm.text import filled
from lamina.session import Scratch
from lamina.sources.tables import read_table

#: The token that closes a text and the history that opens it.
END, START = np.uint64(1), np.uint64(2)
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: A block ends with the text that brings it to so many tokens.
BLOCK_TOKENS = 1 << 20


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: their lowest bytes together, then the next ones,
    up to the highest byte that any of them needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return np.array([len(values), width], dtype="<u8").tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(value: pa.Scalar) -> np.ndarray:
    data = value.as_buffer()
    n, width = map(int, np.frombuffer(data, dtype="<u8", count=2))
    found = np.zeros((n, 8), dtype=np.uint8)
    found[:, :width] = np.frombuffer(pa.decompress(data[16:], n * width, codec="zstd"), dtype=np.uint8).reshape(width, n).T
    return found.view("<u8").reshape(-1)


def coded_blocks(texts: DataFrame) -> DataFrame:
    """``texts`` (``id``, ``held_out``, ``text`` without nulls) in blocks:
    ``block`` (a random key), ``ids``, ``held``, ``sizes`` (tokens of each text),
    ``words`` (sorted hashes of the block's words and START) and ``codes`` (place
    in ``words`` for each token)."""

    def block(rows: pa.RecordBatch, tokens: list[np.ndarray]) -> pa.RecordBatch:
        words, codes = np.unique(np.concatenate([[START], *tokens]), return_inverse=True)
        whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
        values = [pa.array([uuid.uuid4().int >> 65], pa.int64()), whole(rows.column(0)), whole(rows.column(1)),
                  *[pa.array([x], pa.binary()) for x in (packed(np.array(list(map(len, tokens)))), words.astype("<u8").tobytes(), packed(codes[1:]))]]
        return pa.RecordBatch.from_arrays(values, ["block", "ids", "held", "sizes", "words", "codes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, first, held = [], 0, 0
            for i, text in enumerate(batch.column(2)):
                tokens.append(np.append(word_hashes(text.as_buffer()), END))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS or i == batch.num_rows - 1:
                    yield block(batch.slice(first, i + 1 - first), tokens)
                    tokens, first, held = [], i + 1, 0

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "held_out", "text").mapInArrow(
        read, f"block long, ids array<{kind}>, held array<boolean>, sizes binary, words binary, codes binary")


class _Block:
    """One row of ``coded_blocks`` as arrays: codes of histories and of words for
    each token, and whether the token belongs to a training text."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.words = np.frombuffer(row["words"].as_buffer(), dtype="<u8")
        self.word = unpacked(row["codes"]).astype(np.int64)
        self.sizes = unpacked(row["sizes"]).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.history = np.roll(self.word, 1)
        self.history[self.starts] = np.searchsorted(self.words, START)
        self.train = np.repeat(~row["held"].values.to_numpy(zero_copy_only=False).astype(bool), self.sizes)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the different pairs, a token for each, and the pair of each token."""
        return np.unique(combined([self.words[self.history], self.words[self.word]]), return_index=True, return_inverse=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}


def word_counts(blocks: DataFrame) -> DataFrame:
    """``word``, ``c`` and ``c_history``: how often training texts have it as a word and as a history."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Block(row)
            sums = [np.bincount(x[b.train], minlength=len(b.words)) for x in (b.word, b.history)]
            yield pa.RecordBatch.from_arrays([pa.array(b.words.view("<i8")), *map(pa.array, sums)], ["word", "n", "h"])

    return (blocks.select("held", "sizes", "words", "codes").mapInArrow(count, "word long, n long, h long").where("n + h > 0")
            .groupBy("word").agg(F.sum("n").alias("c"), F.sum("h").alias("c_history")))


def pair_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and range of pair hashes: ``seen``, for every pair of the
    block twice its count in all training texts, plus one in the one block that
    speaks for the pair; and ``kinds``, how many pairs the block speaks for that
    have the counts 1 to ``DISCOUNTED`` + 1."""
    width = (1 << 64) // ranges + 1

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Block(row)
            keys, _, pair = b.pairs()
            n = np.bincount(pair[b.train], minlength=len(keys))
            ends = np.searchsorted(keys, np.array([i * width for i in range(1, ranges)], dtype=np.uint64))
            parts = [(i, k, c) for i, (k, c) in enumerate(zip(np.split(keys, ends), np.split(n, ends), strict=True)) if len(k)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"].as_py()] * len(parts), pa.int64()), pa.array([i for i, _, _ in parts], pa.int64()),
                 pa.array([packed(np.diff(k, prepend=np.uint64(0))) for _, k, _ in parts], pa.binary()),
                 pa.array([packed(c) for _, _, c in parts], pa.binary())], ["block", "part", "keys", "n"])

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table.column("keys")]
        n = np.concatenate([unpacked(x) for x in table.column("n")]).astype(np.int64)
        _, pair = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(pair, weights=n).astype(np.int64)[pair]
        trained = np.flatnonzero(n)
        speaks = np.zeros(len(n), dtype=np.int64)
        speaks[trained[np.unique(pair[trained], return_index=True)[1]]] = 1
        ends = np.cumsum([len(k) for k in keys])[:-1]
        kinds = [np.bincount(np.minimum(t[s > 0], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()
                 for t, s in zip(np.split(total, ends), np.split(speaks, ends), strict=True)]
        seen = [packed(x) for x in np.split(2 * total + speaks, ends)]
        return pa.table({"block": table.column("block"), "part": table.column("part"), "seen": pa.array(seen, pa.binary()),
                         "kinds": pa.array(kinds, pa.list_(pa.int64()))})

    sent = blocks.select("block", "held", "sizes", "words", "codes").mapInArrow(slices, "block long, part long, keys binary, n binary")
    return sent.groupBy("part").applyInArrow(count, "block long, part long, seen binary, kinds array<long>")


def discounts(of_count: dict[int, int]) -> list[float]:
    """Good-Turing discount for counts 1 to ``DISCOUNTED``; ``of_count[r]`` is
    the number of pairs seen ``r`` times.  Where so few pairs are seen that the
    formula leaves the range between 0 and 1, half an occurrence is taken off."""
    n = lambda r: of_count.get(r, 0)
    common = (DISCOUNTED + 1) * n(DISCOUNTED + 1) / n(1) if n(1) else 1.0
    found = []
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n(r + 1) / (r * n(r)) - common) / (1 - common) if n(r) and common < 1 else 0.0
        found.append(d if 0 < d < 1 else 1 - 0.5 / r)
    return found


def _answered(blocks: DataFrame, counts: DataFrame, table: DataFrame) -> DataFrame:
    """Blocks with the counts of their pairs (``parts``) and the rows of ``table``
    (by ``word``) for their words (``known``, with the place ``at`` in the block)."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = np.frombuffer(row["words"].as_buffer(), dtype="<i8")
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), row["block"].as_py())), pa.array(np.arange(len(words))), pa.array(words)],
                                             ["block", "at", "word"])

    asked = blocks.select("block", "words").mapInArrow(ask, "block long, at long, word long")
    values = [c for c in table.columns if c != "word"]
    known = asked.join(table, "word").groupBy("block").agg(F.collect_list(F.struct("at", *values)).alias("known"))
    parts = counts.groupBy("block").agg(F.collect_list(F.struct("part", "seen")).alias("parts"))
    return blocks.join(parts, "block").join(known, "block", "left")


def _seen(row: dict[str, pa.Scalar]) -> np.ndarray:
    """What ``pair_counts`` answered, in the order of the block's pairs."""
    parts = row["parts"].values
    order = np.argsort(parts.field("part").to_numpy())
    return np.concatenate([unpacked(parts.field("seen")[int(i)]) for i in order]).astype(np.int64)


def _known(row: dict[str, pa.Scalar], name: str, size: int, missing: float) -> np.ndarray:
    """A column of the word table for each word of the block."""
    found = np.full(size, missing, dtype=np.float64)
    if row["known"].is_valid:
        found[row["known"].values.field("at").to_numpy()] = row["known"].values.field(name).to_numpy(zero_copy_only=False)
    return found


def train(blocks: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame, list[float], int, int]:
    """The model of the training texts in ``blocks``.

    Returns the word table (``word``, ``c``, ``seen``, ``log_word``,
    ``log_weight``), the pair counts, the discounts, the number of tokens and of
    distinct tokens.  Logarithms have base 10.
    """
    words = scratch.save(word_counts(blocks), "words")
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    chance = (F.col("c") + 0.5) / F.lit(total + 0.5 * (distinct + 1))
    counts = scratch.save(pair_counts(blocks, max(1, blocks.count())), "pairs")
    of_count = {r["pos"] + 1: r["k"] for r in counts.select(F.posexplode("kinds").alias("pos", "k")).groupBy("pos").agg(F.sum("k").alias("k")).collect()}
    taken_off = discounts(of_count)

    def successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b, seen = _Block(row), _seen(row)
            own = np.flatnonzero(seen & 1)
            token = b.pairs()[1][own]
            p = _known(row, "p", len(b.words), 0.0)[b.word[token]]
            sums = [np.bincount(b.history[token], weights=x, minlength=len(b.words)).astype(np.float64) for x in (kept(seen[own] >> 1, taken_off), p)]
            yield pa.RecordBatch.from_arrays([pa.array(b.words.view("<i8")), *map(pa.array, sums)], ["word", "kept", "p"])

    freed = (_answered(blocks, counts, words.select("word", chance.alias("p"))).mapInArrow(successors, "word long, kept double, p double")
             .where("kept > 0").groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("p").alias("p")))
    # A history with frequent successors only frees nothing; one more occurrence then stands for the unseen.
    total_seen = F.col("c_history") + F.when(F.col("kept") > F.col("c_history") - 1e-6, 1).otherwise(0)
    weight = F.when(F.col("c_history") > 0, (1 - F.col("kept") / total_seen) / (1 - F.col("p"))).otherwise(1.0)
    table = words.join(freed, "word", "left").select(
        "word", "c", total_seen.alias("seen"), F.log10(chance).alias("log_word"), F.coalesce(F.log10(weight), F.lit(0.0)).alias("log_weight"))
    return scratch.save(table, "word-table"), counts, taken_off, total, distinct


def kept(n: np.ndarray, taken_off: list[float]) -> np.ndarray:
    """Counts after the discount."""
    return n * np.array([1.0, *taken_off, 1.0])[np.minimum(n, DISCOUNTED + 1)]


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all documents under a model of those that are not ``held_out``.

    ``id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (words alone) and
    ``score``.  A null or empty text consists of its end alone.  Rows that
    repeat an id are scored each by their own text.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), filled(F.col(text_col)).alias("text"))
    blocks = scratch.save(coded_blocks(texts), "blocks")
    words, counts, taken_off, total, distinct = train(blocks, scratch)
    unknown = float(np.log10(0.5 / (total + 0.5 * (distinct + 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Block(row)
            n = (_seen(row) >> 1)[b.pairs()[2]]
            value = lambda name, missing: _known(row, name, len(b.words), missing)
            base = value("log_word", unknown)[b.word]
            pair = np.log10(np.maximum(kept(n, taken_off), 1e-300) / np.maximum(value("seen", 1.0), 1.0)[b.history])
            full = np.where(n > 0, pair, base + value("log_weight", 0.0)[b.history])
            sums = [np.add.reduceat(x, b.starts) for x in ((value("c", 0.0) > 0)[b.word].astype(np.int64), base, full)]
            yield pa.RecordBatch.from_arrays([row["ids"].values, row["held"].values, pa.array(b.sizes), *map(pa.array, sums)],
                                             ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    found = _answered(blocks, counts, words).mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select("id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``; a fifth of them, chosen by a check sum of
    the id, is held out of the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return scored(read_table(spark, root, "documents"), held_out).withColumnRenamed("id", "doc_id")
