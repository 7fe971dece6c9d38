"""Token files and web archives, compared with the tokenizer library and plain Python."""

import base64
import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lamina.llm import token_files, web_archive
from lamina.llm.tokens import vocabulary_path

LONG = "antidisestablishmentarianism, " * 30_000


def test_stored_ids_equal_those_of_the_library(spark, tmp_path):
    texts = [(3, "Hello, world.  It's 3.14!"), (1, None), (9, ""), (4, "a~b ~ ~~"), (5, "\x1cnot a blank\x1f"), (6, LONG), (7, "ÉCOLE straße 😀"), (8, "x y x y")]
    spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, start int").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    library, start, wanted = Tokenizer.from_file(vocabulary_path()), 0, []
    for i, t in sorted(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        wanted.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.stored_tokens(spark, str(tmp_path)).collect())) == wanted


def test_no_documents_give_no_files(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_files.stored_tokens(spark, str(tmp_path)).count() == 0


#: Invented pages: copies under other URLs, null and empty payloads, an equal URL, a repeated row.
PAGES = [(4, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, "http://a.example/", "other"), (5, None, None),
         (6, "http://c.example/", ""), (7, "http://c.example/", "é" * 50_000), (8, "no scheme", "é" * 50_000), (9, "http://d.example", "twice"),
         (9, "http://d.example", "twice")]


@pytest.mark.parametrize("rows", [PAGES, []])
def test_archived_pages_equal_their_definition(spark, tmp_path, rows):
    spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3).write.parquet(
        str(tmp_path / "pages.parquet"))
    wanted = []
    for i, _, html in rows:
        payload = (html or "").encode()
        first = min(j for j, _, other in rows if (other or "").encode() == payload)
        wanted.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if first == i else "revisit", None if first == i else first))
    found = web_archive.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
