"""Language-model scores against the same model in plain Python."""

from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from lamina.llm.language_model import discounts, scored

SPACES = " \t\n\x0b\x0c\r"


def tokens(text):
    """Words with A-Z in lower case, then the end of the text."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in SPACES:
        lower = lower.replace(blank, " ")
    return [w for w in lower.split(" ") if w] + [None]


def katz(texts, held_out):
    """Word score and pair score of every text."""
    pairs_of = lambda words: list(zip(["<s>", *words[:-1]], words, strict=True))
    trained = [tokens(t) for t, h in zip(texts, held_out, strict=True) if not h]
    words = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in pairs_of(t))
    total, distinct = sum(words.values()), len(words)
    chance = lambda w: (words[w] + 0.5) / (total + 0.5 * (distinct + 1))
    off = discounts(Counter(n for n in pairs.values() if n <= 6))
    kept = {p: n * off[n - 1] if n <= 5 else n for p, n in pairs.items()}
    after = {}
    for (h, w), k in kept.items():
        after.setdefault(h, []).append((w, k, pairs[h, w]))
    seen, weight = {}, {}
    for h, found in after.items():
        count, rest = sum(n for _, _, n in found), sum(k for _, k, _ in found)
        seen[h] = count + (rest > count - 1e-6)
        weight[h] = (1 - rest / seen[h]) / (1 - sum(chance(w) for w, _, _ in found))
    # With each history, all words and the one unknown share exactly one.
    for h in seen:
        unseen = sum(chance(w) for w in words if (h, w) not in pairs) + 0.5 / (total + 0.5 * (distinct + 1))
        assert isclose(sum(k for _, k, _ in after[h]) / seen[h] + weight[h] * unseen, 1)
    for text in map(tokens, texts):
        score = sum(log10(kept[p] / seen[p[0]] if p in pairs else weight.get(p[0], 1) * chance(p[1])) for p in pairs_of(text))
        yield len(text), sum(w in words for w in text), sum(log10(chance(w)) for w in text), score


def test_scores_match_plain_python(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"W{k}" for k in rng.zipf(1.4, rng.integers(1, 60)) if k < 500) for _ in range(150)]
    texts += [None, "", " \t", "É é\x0bW1\xa0w2", "w1 " * 3000, texts[0], texts[0]]
    rows = [(i if i < 155 else 3, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, block int").repartition(3)
    found = sorted(scored(docs, F.col("doc_id") % 5 == 1).collect(), key=lambda r: (r["id"], r["score"]))
    exact = sorted(((i, *x) for (i, *_), x in zip(rows, katz(texts, [r[0] % 5 == 1 for r in rows]), strict=True)), key=lambda r: (r[0], r[-1]))
    assert len(found) == len(exact)
    for r, (i, n, known, base, score) in zip(found, exact, strict=True):
        assert (r["id"], r["held_out"], r["n_tokens"], r["n_known"]) == (i, i % 5 == 1, n, known)
        assert isclose(r["base_score"], base, rel_tol=1e-9) and isclose(r["score"], score, rel_tol=1e-9)


def test_no_texts_and_no_training_texts(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, None)], "doc_id long, text string")
    assert scored(docs.limit(0), F.lit(False)).count() == 0
    rows = scored(docs, F.lit(True)).collect()
    assert {r["n_tokens"] for r in rows} == {1, 3} and all(r["train_tokens"] == r["n_known"] == 0 for r in rows)
