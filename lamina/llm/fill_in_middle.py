"""Fill-in-the-middle training texts.

A text is cut into prefix, middle and suffix, and its parts are put in another
order behind the marks ``<P>``, ``<S>`` and ``<M>``, so that a model learns to
write the middle last.  Where a text is cut, and whether at all, follows from its
id alone.

Texts travel as pieces of bounded length, keyed by document and position in the
output.  One shuffle brings the pieces of a document together, in order; the
output is then read as a stream, whatever its length.  To prove that nothing was
lost, each text is put back together from its output alone: the pieces are sorted
once more, where they lie, by their place in the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lamina.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Place of each part in the original text.
_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_END = 3
#: Rows and bytes that a task hands on at once.
_ROWS, _BYTES = 4096, 1 << 23

_PIECES = "doc_id long, print long, place long, form string, n long, prefix_chars long, middle_chars long, piece binary"
_PARTS = f"{_PIECES}, part int, copies long, output_sha256 string"
_TEXTS = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
          "restored_sha256 string")


def _streamed(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a function to the rows of each partition, in batches of bounded size."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    piece = arrow.get_field_index("piece")

    def batch(waiting: list[tuple]) -> pa.RecordBatch:
        columns = zip(*waiting, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for row in function(_rows(batches)):
            waiting.append(row)
            size += len(row[piece] or b"") if piece >= 0 else 0
            if len(waiting) >= _ROWS or size >= _BYTES:
                yield batch(waiting)
                waiting, size = [], 0
        if waiting:
            yield batch(waiting)

    return rows.mapInArrow(run, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True)


def cut(text: str, doc_id: int | None, seed: int, share: int, suffix_first: int) -> tuple[str, int, int]:
    """Form (``plain``, ``psm`` or ``spm``) and the two places where a text is cut."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whether, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= share or any(m.decode() in text for m in _PART):
        return "plain", 0, 0
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    return "spm" if order % 100 < suffix_first else "psm", low, high


def output_pieces(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20, chunk: int = 1 << 16,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The output of every document in pieces of at most ``chunk`` characters;
    joined in order of ``place`` they are the output text.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    those with the suffix in front.  Empty texts, and texts that hold one of the
    marks, stay as they are.  A null text counts as empty, a null id is a key
    like any other.  ``print`` tells apart texts that share an id.
    """

    def pieces(texts: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, print_ in texts:
            form, low, high = cut(text, doc_id, seed, share, suffix_first)
            n = len(text)
            spans = {"plain": [(b"", 0, n)],
                     "psm": [(PREFIX, 0, low), (SUFFIX, high, n), (MIDDLE, low, high)],
                     "spm": [(SUFFIX, high, n), (PREFIX, 0, low), (MIDDLE, low, high)]}[form]
            sizes = (None, None) if form == "plain" else (low, high - low)
            place = 0
            for mark, start, end in spans:
                for at in range(start, max(end, start + 1), chunk):
                    piece = text[at:min(at + chunk, end)].encode()
                    yield doc_id, print_, place, form, n, *sizes, mark + piece if at == start else piece
                    place += 1

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("print"))
    return _streamed(rows, pieces, _PIECES)


def in_order(pieces: DataFrame) -> DataFrame:
    """Pieces with those of each document side by side, in order of output."""
    return pieces.repartition("doc_id", "print").sortWithinPartitions("doc_id", "print", "place")


def rearranged_texts(ordered: DataFrame) -> DataFrame:
    """One row per document from its pieces ``in_order``: its form, the sizes of
    its parts, and the digests of the output and of the text restored from it.

    Equal rows (same id, same text) give equal results, as often as they occur.
    """

    def parts(pieces: Iterator[tuple]) -> Iterator[tuple]:
        """Digest each output; name the part of the original each piece belongs to."""
        key = last = None
        for row in pieces:
            doc_id, print_, place, form, *_, piece = row
            if (doc_id, print_) != key:
                if key:
                    yield *last[:7], None, _END, copies, digest.hexdigest()
                key, seen, copies, part, digest = (doc_id, print_), -1, 0, 0, hashlib.sha256()
            copies += place == 0
            last = row
            if place == seen:
                continue
            seen = place
            digest.update(piece)
            if form != "plain" and piece[:3] in _PART:
                part, piece = _PART[piece[:3]], piece[3:]
            yield *row[:7], piece, part, None, None
        if key:
            yield *last[:7], None, _END, copies, digest.hexdigest()

    def texts(pieces: Iterator[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for doc_id, _, _, form, n, prefix, middle, piece, part, copies, output in pieces:
            if part < _END:
                digest.update(piece)
                continue
            for _ in range(copies):
                yield doc_id, n, form, prefix, middle, output, digest.hexdigest()
            digest = hashlib.sha256()

    original = _streamed(ordered, parts, _PARTS).sortWithinPartitions("doc_id", "print", "part", "place")
    return _streamed(original, texts, _TEXTS)


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every text of ``documents`` and check that it can be restored."""
    return rearranged_texts(in_order(output_pieces(read_table(spark, root, "documents"))))
