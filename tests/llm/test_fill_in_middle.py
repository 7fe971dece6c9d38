"""Rearranged texts, compared with the rule written out in plain Python."""

import hashlib

import pytest

from lamina.llm import fill_in_middle as fim

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    """Output text and row of one document, by the definition."""
    text = text or ""
    h = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if n == 0 or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return (doc_id, n, "plain", None, None, sha(text), sha(text)), text
    a, b = min(h1 % (n + 1), h2 % (n + 1)), max(h1 % (n + 1), h2 % (n + 1))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if h4 % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, form, len(prefix), len(middle), sha(out), sha(text)), out


#: Invented texts: null, empty, very long, with marks, beyond ASCII, repeated rows and repeated ids.
ROWS = ([(i, f"text {i} " * (i % 7) + "é😀\n<P <S") for i in range(200)]
        + [(500, None), (501, ""), (502, "has <M> inside"), (503, "ab" * 90_000), (504, "é😀" * 40_000), (None, "no id"), (None, None),
           (7, "another text of the same id"), (505, "twice"), (505, "twice"), (505, "<P>"), (506, "x"), (-3, "negative id")])


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those the operator makes must not disturb it.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, place string, n int").repartition(5)


@pytest.mark.parametrize("chunk", [1 << 16, 3])
def test_every_text_is_rearranged_and_restored(docs, chunk):
    if chunk == 3:
        docs = docs.where("length(text) < 1000 or text is null")
    found = fim.rearranged_texts(fim.in_order(fim.output_pieces(docs, chunk=chunk))).collect()
    wanted = [expected(r["doc_id"], r["text"])[0] for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_pieces_join_to_the_output(docs):
    joined = {}
    for r in fim.output_pieces(docs.where("doc_id < 500").distinct(), chunk=5).orderBy("place").collect():
        joined[r["doc_id"], r["print"]] = joined.get((r["doc_id"], r["print"]), b"") + r["piece"]
    assert sorted(x.decode() for x in joined.values()) == sorted(expected(i, t)[1] for i, t in ROWS if i is not None and i < 500)


def test_no_documents(docs):
    assert fim.rearranged_texts(fim.in_order(fim.output_pieces(docs.limit(0)))).count() == 0
