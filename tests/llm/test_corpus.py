"""Corpus operators on small tables, compared with plain Python."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lamina.llm import (exact_dedup, language_model, mixing, near_dedup, packing, privacy, quality, token_files, url_filter,
                        web_archive)
from lamina.llm.tokens import vocabulary_path
from lamina.session import Scratch

LONG = " ".join(f"word{i}" for i in range(6000))
BASE = [f"w{i}" for i in range(60)]
#: Invented texts: null, empty and very long ones, copies, repeated rows.
TEXTS = [(1, "a b  c"), (2, "a\tb c"), (3, None), (4, ""), (5, LONG), (6, LONG + " end"), (7, " ".join(BASE)),
         (8, " ".join(BASE[:-1] + ["x"])), (9, "mail me.1@site.example now, 10.0.0.1 or +1 (555) 010-9999"), (9, "mail me.1@site.example now, 10.0.0.1 or +1 (555) 010-9999"), (None, "a b c")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i and i % 2 else None, 1, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, size string")


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(folder=os.environ["TOKENIZER_DIR"])


def test_exact_copies(docs):
    for digest_all in (True, False):
        found = {r["id"]: r for r in exact_dedup.exact_duplicates(docs, digest_all=digest_all).collect()}
        assert found[2]["keep_id"] == found[None]["keep_id"] == 1 and found[1]["group_size"] == 3
        assert found[4]["keep_id"] == 3 and found[5]["kept"] and found[9]["group_size"] == 2
    assert exact_dedup.exact_duplicates(docs, digest_all=True).where("id = 2").first()["digest"] == hashlib.sha256(b"a b c").hexdigest()
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 3, 5, 6, 7, 8, 9}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_keep_every_text(spark):
    rows = [(1, "copied", "a"), (None, "copied", "b"), (None, "only here", "c"), (2, "copied", "d"), (2, "also  only here", "e"),
            (3, "twice", "f"), (3, "twice", "f"), (None, "no id", "g"), (None, "no id", "g")]
    kept = exact_dedup.without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r["source"] for r in kept.collect()) == ["a", "c", "e", "f", "g"]


def test_near_copies(docs):
    found = {r["id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert found[6]["component_id"] == 5 and found[8]["component_id"] == 7 and found[2]["component_id"] == 1
    assert found[3]["component_id"] == 3 and found[4]["n_shingles"] == 0
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_without_ids_leave_other_texts_alone(spark):
    near = [" ".join(BASE[:-1] + [w]) for w in "pqr"]
    rows = [(7, near[0], "a"), (None, near[1], "b"), (None, "only here once", "c"), (9, near[2], "d"), (9, "also only here", "e"),
            (None, "twice the same row", "f"), (None, "twice the same row", "f"), (4, None, "g"), (4, None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["source"] for r in kept.collect()) == ["a", "c", "e", "f", "g", "h"]
    assert near_dedup.without_near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(25):
        base = [f"v{k}" for k in rng.integers(0, 400, 60)]
        for copy in range(5):
            words = list(base)
            for at in rng.integers(0, 60, copy):
                words[at] = "Edit" + str(rng.integers(0, 9))
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (t.lower().split() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for k in range(i):
            if 100 * len(sets[i] & sets[k]) >= 80 * len(sets[i] | sets[k]):
                low, high = sorted((group[i], group[k]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in near_dedup.near_duplicates(docs, width=3, similarity="0.8").collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group and len(set(group)) > 25
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))


def test_pieces_hold_every_id_once(docs, vocabulary):
    rows = packing.pack_documents(docs.where("doc_id < 9"), vocabulary).collect()
    lengths = Counter()
    for r in rows:
        lengths[r["id"]] += len(r["token_ids"]) // 4
    assert all(lengths[r["id"]] == r["doc_tokens"] for r in rows) and lengths[3] == lengths[4] == 1
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + len(r["token_ids"]) // 4
    assert max(ends.values()) <= 2048


@pytest.mark.parametrize("sizes", [[5], [2048] * 3, [700, 700, 700, 700, 700, 1], list(range(1, 400))])
def test_windows_stay_within_capacity(sizes):
    where = packing.fill_windows(sizes, 2048)
    assert np.bincount(where, weights=sizes).max() <= 2048


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_codes_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 3000).astype("<u4")
    lengths = token_files.code_lengths(np.bincount(ids, minlength=1), 14)
    code, offsets = token_files.encode_ids(ids, token_files.canonical_codes(lengths), lengths)
    assert lengths.max(initial=0) <= 14
    assert (token_files.decode_ids(code, offsets, n, token_files.decoding_table(lengths)) == ids).all()


def test_token_files_round_trip(spark, docs, vocabulary):
    scratch = Scratch(spark, "test-token-files")
    tokens = scratch.save(token_files.tokenized(docs, vocabulary, 2), "tokens")
    files = token_files.write_token_files(tokens, scratch.folder("files"), token_files.id_counts(tokens), block_ids=1000)
    back = token_files.read_token_files(scratch.save(files, "list"))
    key = lambda r: (r["id"] or -1, bytes(r["token_ids"]))
    assert sorted(map(key, back.collect())) == sorted(map(key, tokens.collect()))


def test_personal_data(docs):
    found = {r["id"]: r["base"] for r in privacy.personal_data(docs).collect()}
    assert [(privacy.KINDS[x["rank"]], x["hit"]) for x in found[9]] == [
        ("email", "me.1@site.example"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999")]
    assert found[3] == found[5] == []


def test_name_beside_several_values_is_revealing(spark):
    # Invented contact blocks and addresses.
    block = "{0} Zorblatt, z@site.example, 10.0.0.1, +1 (555) 010-9999 {0}"
    rows = [(i, block.format(f"{'abcdefgh'[i] * 3}")) for i in range(8)]
    rows += [(i, f"write to user{i}@site.example today") for i in range(100, 900)]
    found = privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in found.where("id < 8").collect():
        terms = [x["hit"] for x in r["spans"] if privacy.KINDS[x["rank"]] == "term"]
        assert "Zorblatt" in terms
    assert found.where("id >= 100 and size(spans) > 1").count() == 0
    clean = {r["id"]: r["clean"] for r in found.where("id in (1, 100)").collect()}
    assert clean == {1: "bbb , [EMAIL], [IP], [PHONE] bbb", 100: "write to [EMAIL] today"}


def test_sanitised_texts_keep_what_is_harmless(spark):
    # Invented notes; the name also occurs alone, so it is only cut to its initial.
    rows = [(i, f"n{'abcdefgh'[i] * 3} Quillfeather q@site.example") for i in range(8)] + [(i, "Quillfeather flies") for i in range(10, 14)]
    rows += [(i, f"to user{i}@site.example") for i in range(100, 900)] + [(None, None), (None, ""), (900, "plain"), (900, "plain")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, clean string")
    found = privacy.sanitised_documents(docs)
    texts = [(r["doc_id"], r["text"]) for r in found.where("doc_id is null or doc_id < 100 or doc_id = 900").collect()]
    assert found.columns == docs.columns and found.count() == len(rows)
    assert (0, "naaa Q. [EMAIL]") in texts and (10, "Q. flies") in texts and (None, None) in texts and texts.count((900, "plain")) == 2


def test_statistics_count_repeats(docs):
    spark = docs.sparkSession
    text = "\n".join([" ".join(BASE[:10])] * 3 + ["#", "", "#"])
    s = quality.text_statistics(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert (s[0][1]["n_words"], s[0][1]["n_dup_lines"], s[0][1]["n_repeat_words"], s[0][1]["n_symbols"]) == (32, 3, 30, 2)
    assert s[1][1]["n_words"] == 0


def test_rules_find_what_marks_bad_documents(spark):
    rows = [(i, ("# ! " if i % 3 == 0 else "plain words ") * (20 + i % 7), int(i % 3 > 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = quality.good_documents(labelled.drop("quality").withColumn("text", labelled["text"]), labelled)
    assert kept.count() == 0  # every text repeats itself, which the base limits reject
    measured = quality.text_statistics(labelled.withColumnRenamed("doc_id", "id")).selectExpr("id", "statistics", "quality = 0 as bad")
    rules = quality.learn_rules(measured)
    assert rules and measured.where(quality.verdict(rules, measured["statistics"]) == measured["bad"]).count() == 0
    assert quality.learn_rules(measured.limit(0)) == []


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), None if i % 4 == 0 else f"s{i % 4}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.sample_copies(docs, mixing.alternating_targets(docs)).toPandas()
    assert len(found) == 2000 and found.copies.max() <= 2
    found["taken"] = found["size"] * found.copies
    for target, taken in found.groupby("target").taken.sum().items():
        n = len(found[found.target == target].source.unique()) + found[found.target == target].source.isna().any() * 0
        assert abs(taken / n - target) <= 10
    assert mixing.mixed_corpus(docs.limit(0)).count() == 0


def test_mix_goes_on_behind_a_document_that_does_not_fit(spark):
    sizes = {i: 5000 if i % 50 == 0 else 20 + i % 31 for i in range(400)}
    docs = spark.createDataFrame([(i, "w " * n, "s") for i, n in sizes.items()], "doc_id long, text string, source string")
    for seed, share in ((1, 0.37), (2, 0.81), (3, 1.43)):
        goal = share * sum(sizes.values())
        targets = spark.createDataFrame([("s", sum(sizes.values()), goal)], "source string, source_size long, target double")
        found = mixing.sample_copies(docs, targets, seed=seed).toPandas()
        taken = (found["size"] * found.copies).sum()
        assert abs(taken - goal) <= 0.5 * min(sizes.values()) or abs(taken - goal) < 0.02 * goal


def test_mix_prefers_prose_and_doubles_at_most(spark):
    rows = [(i, ("plain words " if i % 2 else "1 2,3 [4] 5 ") * 5, "ab"[i % 4 // 2]) for i in range(4000)]
    docs = spark.createDataFrame(rows + [(None, None, None)], "doc_id long, text string, source string")
    found = mixing.preferred_copies(docs, total_share=1.3).toPandas()
    assert len(found) == 4001 and found.copies.max() <= 2
    part = found[found.source == "b"]
    assert part.copies[part.id % 2 == 1].mean() > part.copies[part.id % 2 == 0].mean() + 0.1
    for _, rows_of in found[found["size"] > 0].groupby("source"):
        assert abs((rows_of["size"] * rows_of.copies).sum() - rows_of.target.iloc[0]) <= 10


def test_mix_follows_the_weights_of_documents(spark):
    rows = [(i, "w " * (1 + i % 9), "s", 3.0 if i % 2 else 1.0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight double")
    size = sum(1 + i % 9 for i in range(4000))
    for share, heavy, light in ((0.5, 0.75, 0.25), (1.0, 1.5, 0.5)):
        targets = spark.createDataFrame([("s", size, share * size)], "source string, source_size long, target double")
        found = mixing.sample_copies(docs, targets, weight_col="weight").toPandas()
        assert abs((found["size"] * found.copies).sum() - share * size) <= 9
        means = found.groupby(found.id % 2).copies.mean()
        assert abs(means[1] - heavy) < 0.04 and abs(means[0] - light) < 0.04


def test_model_is_better_than_words_alone(spark):
    rows = [(i, " ".join(f"a{(i * 7 + k) % 50}" for k in range(40))) for i in range(100)] + [(100, None), (101, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = docs["doc_id"] % 5 == 1
    found = language_model.scored(docs, held).toPandas().set_index("id")
    assert found.loc[100].n_tokens == 1 and found[found.held_out].score.sum() > found[found.held_out].base_score.sum()


def test_trust_follows_links_and_distrust_goes_back(spark):
    rows = [("a", "allow", '<a href="http://b/x">'), ("b", None, ""), ("x", "block", ""), ("y", None, '<a href="https://x/">'), ("z", None, None)]
    pages = spark.createDataFrame(rows, "host string, verdict string, html string")
    found = {r["host"]: r["blocked"] for r in url_filter.judged_hosts(pages, Scratch(spark, "test-hosts")).collect()}
    assert found == {"a": False, "b": False, "x": True, "y": True, "z": False}


def test_page_ranks_match_numpy(spark):
    rng = np.random.default_rng(5)
    links = np.triu(rng.integers(0, 3, (9, 9)), 1) + np.diag(np.ones(8), -1)
    share = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    seeds = np.array([1, 0.5] + [0] * 7)
    exact = lambda start: np.linalg.solve(np.eye(9) - 0.5 * share.T, start)
    edges = spark.createDataFrame([("w", str(i), str(k), float(share[i, k])) for i, k in zip(*np.nonzero(share))],
                                  "way string, source string, target string, share double")
    start = spark.createDataFrame([("w", str(i), float(x)) for i, x in enumerate(seeds)], "way string, host string, seed double")
    found = sorted(url_filter.page_ranks(edges, start, Scratch(spark, "test-ranks"), damping=0.5).collect(), key=lambda r: r["host"])
    assert np.allclose([r["from_all"] for r in found], exact(np.ones(9)), rtol=3e-3)
    assert np.allclose([r["from_seeds"] for r in found], exact(seeds), atol=5e-3)


def test_rules_and_parts_of_urls(spark):
    urls = {"http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "https://b.net": ("b.net", "", None, None),
            "x://b.net/?": ("b.net", "/", "net/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
            "ftp://www.example.com/de/#a": ("www.example.com", "/de/", "example.com/de/", "block"), "no scheme": ("", "", None, None),
            None: ("", "", None, None), "http://h.org?u=http://x.net/": ("h.org", "", None, None)}
    host, path = url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("h"), path.alias("p"),
                                                                            url_filter.matching_rule(host, path).alias("fit"))
    for r in found.collect():
        assert (r["h"], r["p"], *(r["fit"] or (None, None))) == urls[r["url"]]


@pytest.mark.parametrize("blocked, linking", [(10, 1), (1, 40)])
def test_distrust_holds_for_many_blocked_or_linking_hosts(spark, blocked, linking):
    rows = [(f"bad{i}", "block", "") for i in range(blocked)] + [(f"plain{i}", None, "") for i in range(20 - linking // 2)]
    rows += [(f"near{i}", None, '<a href="http://bad0/">') for i in range(linking)]
    rows.append(("mixed", None, '<a href="http://bad0/">' + "".join(f'<a href="http://plain{i % 2}/{i}">' for i in range(9))))
    pages = spark.createDataFrame(rows, "host string, verdict string, html string")
    found = url_filter.judged_hosts(pages, Scratch(spark, "test-distrust")).where("blocked").collect()
    assert {r["host"] for r in found} == {f"bad{i}" for i in range(blocked)} | {f"near{i}" for i in range(linking)}


def test_archives_round_trip_and_lookup(spark):
    rows = [(1, "http://a.example/1", "same"), (2, "http://b.example/", "same"), (3, None, None), (4, "http://a.example/1", "é" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    scratch = Scratch(spark, "test-archive")
    archives = scratch.save(web_archive.write_archives(pages, scratch.folder("files")), "list")
    found = {r["page_id"]: r for r in web_archive.read_archives(archives).collect()}
    assert found[2]["refers_to"] == 1 and found[2]["payload_bytes"] == 4 and found[4]["payload"].decode() == "é" * 9
    wanted = spark.createDataFrame([("http://a.example/1",), ("http://none.example/",)], "url string")
    assert sorted(r["page_id"] for r in web_archive.find_captures(archives, wanted).collect()) == [1, 4]
