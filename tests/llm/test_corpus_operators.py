"""Corpus operators on small made-up rows, against brute force and exact round trips."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starlane.llm import (embedding_links, language_id, license_scan, mixing, packing, quality_model, search, secret_scan,
                          sharding, similarity_join)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, slot int, _rank string"


def documents(spark, texts, **columns):
    """Rows with the usual columns and two whose names clash with names that operators use."""
    return spark.createDataFrame([(i, t, columns.get("lang", ["en"] * len(texts))[i], f"s{i % 3}" if i % 5 else None,
                                   None if t is None else len(t), i, "x") for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def mixed_texts():
    rng = random.Random(4)
    words = ["the", "of", "trade", "route", "star", "ship", "cargo", "value", "Ünder", "it's"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 20, 60]))) for _ in range(40)]
    return texts + [texts[2], texts[2], None, "", " \n", "word " * 6000]


def test_packing_places_every_token_once(spark, mixed_texts):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(documents(spark, mixed_texts), max_tokens=64).collect()
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    lengths, sequences = Counter(), defaultdict(list)
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(mixed_texts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packed_sequences_hold_the_token_ids(spark, mixed_texts):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(documents(spark, mixed_texts), max_tokens=64).orderBy("doc_id", "start").collect()
    tokenizer, ids = Tokenizer.from_str(packing.read_tokenizer()), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"]
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(mixed_texts)}


def test_encoder_gives_the_ids_of_the_tokenizer():
    encoder, rng = packing.Encoder(packing.read_tokenizer()), random.Random(1)
    parts = [*"ab'sSt. ,\n\t é²½\x1c\x85-_!1", "don't ", "'ll", " \n", " <|endoftext|>", "\u200b", "語", "\U0001f680"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [" " * 1_000_000 + "a", "\n" * 500_000, "ab" * 200_000]
    whole = encoder.thorough.encode_batch(texts, add_special_tokens=False)
    assert [encoder.encode(t) for t in texts] == [np.array(w.ids, "<u4").tobytes() for w in whole]


def test_prefix_tree_finds_every_link(spark):
    rng, threshold = random.Random(7), similarity_join.Threshold(90)
    base = [[rng.getrandbits(60) for _ in range(n)] for n in (3, 12, 40, 150)]
    sets = {tuple(sorted({x if rng.random() > .05 else rng.getrandbits(60) for x in rng.choice(base)})) for _ in range(80)}
    sets = [np.array(s, np.uint64) for s in sorted(sets)]
    leader = list(range(len(sets)))
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j]))]
    for i, j in links:
        assert set(similarity_join.signatures(sets[i], threshold)) & set(similarity_join.signatures(sets[j], threshold))
    for _ in sets:
        for i, j in links:
            leader[i] = leader[j] = min(leader[i], leader[j])
    assert links and similarity_join.linked_sets(sets, threshold).tolist() == leader


def test_similar_documents_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = documents(spark, ["a b", text, text + " more", "A  B", None, "", text.replace("w50", "x")])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_components(rows, group_size=2).collect()}
    assert got == {0: (1, 0), 1: (98, 1), 2: (99, 1), 3: (1, 0), 4: (0, 4), 5: (0, 5), 6: (98, 1)}


def test_rare_ngrams_find_the_links_that_brute_force_finds(spark):
    rng = random.Random(11)
    passage = [rng.randrange(10**6) for _ in range(60)]
    texts = [None, "", "a b"]
    for _ in range(12):
        base = [rng.randrange(10**6) for _ in range(rng.choice([8, 60, 200]))] + passage
        texts += [" ".join(str(w if rng.random() > .02 * copy else "x") for w in base) for copy in range(4)]
    sets = [set(similarity_join.shingle_hashes(t, 5).tolist()) for t in texts]
    component = list(range(len(texts)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    rows = documents(spark, texts)
    got = {r["doc_id"]: r["component_id"] for r in similarity_join.similar_components(rows, 5, 80, by_rarest=True).collect()}
    assert links and got == dict(enumerate(component))
    assert sorted(r["doc_id"] for r in similarity_join.keep_one_of_each(rows).collect()) == sorted(set(component))


def test_license_phrases_and_notices(spark):
    texts = ["Under the MIT License, or the mit-license.", "GNU General Public License", "Licensed under CC BY-NC 4.0.", None, "license"]
    got = [tuple(r)[1:7] for r in sorted(license_scan.scan_licenses(documents(spark, texts)).collect())]
    assert got == [(8, 2, 2, 6, "mit", "mit"), (4, 1, 1, 1, "gpl", "gpl"), (7, 0, None, None, "", "cc-by-nc"),
                   (0, 0, None, None, "", ""), (1, 0, None, None, "", "")]


def test_edited_notices_keep_their_label(spark):
    texts, expected = [], []
    for notice, label in license_scan.NOTICES:
        words = notice.split()
        for i, word in enumerate(words):
            if word not in license_scan.NAMES:
                texts += [" ".join(["so", *words[:i], *edit, *words[i + 1:], "there"]) for edit in (["x"], [], [word, "x"])]
                expected += [label] * 3
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [(texts[i], label) for i, label in enumerate(expected) if label not in got[i].split(",")] == []


def test_repeated_pairs_and_other_licenses_are_no_notice(spark):
    texts = ["4.0 4.0 4.0 4.0 4.0", "2.0 " * 6, "licensed under CC BY-ND 4.0", "released under the Eclipse license"]
    assert {r["labels"] for r in license_scan.scan_licenses(documents(spark, texts)).collect()} == {""}


def test_ledger_scans_only_new_pairs_of_content_and_rule(spark, scratch):
    # The credentials here are made up for this test.
    ledger = f"{scratch}/ledger"
    first = documents(spark, ["é password=abcdefgh1 end", "token: short", None, "é password=abcdefgh1 end"])
    secret_scan.scan_new_contents(first, ledger, secret_scan.BASE_RULES)
    assert spark.read.parquet(ledger).count() == 3
    secret_scan.scan_new_contents(first, ledger, secret_scan.BASE_RULES)
    assert spark.read.parquet(ledger).count() == 3
    report = {r["doc_id"]: r["spans"] for r in secret_scan.secret_report(first, ledger).collect()}
    assert spark.read.parquet(ledger).count() == 6  # the rules that were new
    assert report == {0: "assign:2:20", 1: "", 2: "", 3: "assign:2:20"}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(first, ledger).collect()}
    assert clean == {0: "é [secret] end", 1: "token: short", 2: None, 3: "é [secret] end"}


def test_whole_private_keys_are_redacted(spark):
    # The keys here are made up for this test.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEabc+/12\nxyzQ=="
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{fields}{body}\n{end}", f"{begin}\n{fields}{body}"]
    keys += [key.replace("\n", "\\n") for key in keys]
    clean = secret_scan.redact_secrets(documents(spark, [f'key = "{key}", next' for key in keys])).collect()
    assert [r["text"] for r in clean] == ['key = "[secret]", next'] * len(keys)


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = spark.createDataFrame([(i, "w " * rng.randint(0, 40), ["a", "b", "c", None][min(3, i % 9)]) for i in range(3000)],
                                 "doc_id bigint, text string, source string")
    got = mixing.mix_counts(rows).collect()
    assert sorted(got) == sorted(mixing.mix_counts(rows).collect())
    taken, target = Counter(), {}
    for r in got:
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert math.isclose(sum(target.values()), sum(target))


def test_mix_of_few_uneven_documents_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 30), "abcdef"[i % 6], "own", 7) for i in range(360)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, target string, _size int")
    taken, target = Counter(), {}
    for r in mixing.mix_counts(frame).collect():
        taken[rows[r["doc_id"]][2]] += r["taken"]
        target[rows[r["doc_id"]][2]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    # The mixed corpus keeps columns of any name, and holds each document as often as it is counted.
    mixed = mixing.mix_documents(frame)
    assert mixed.columns == frame.columns
    words = Counter()
    for r in mixed.collect():
        assert tuple(r) == rows[r["doc_id"]]
        words[r["source"]] += len(r["text"].split())
    assert words == taken


def test_documents_without_labelled_languages_are_kept(spark):
    rows = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert sorted(language_id.keep_known_languages(rows).collect()) == [(1, "some text", None), (2, None, None)]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * 0.1).tolist() for i in range(300)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [1.0]]
    got = {r["vec_id"]: r for r in embedding_links.link_embeddings(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>"), cell_size=30, block_size=20).collect()}
    unit = np.array(vectors[:301])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(301)])
    assert (found <= expected).all() and found.sum() >= 0.9 * expected.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(301, 305))


def test_embedding_recall_does_not_depend_on_the_order_of_ids(spark):
    rng = np.random.default_rng(6)
    tight = np.repeat(np.eye(8)[:2], 600, 0) + rng.normal(size=(1200, 8)) * 0.01
    vectors = np.concatenate([tight, rng.normal(size=(3000, 8))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in embedding_links.link_embeddings(rows, cell_size=20).collect()}
    found = sum(got[i] for i in range(1200, len(vectors)))
    assert found >= 0.97 * expected[1200:].sum() > 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = sharding.shard_documents(documents(spark, [None, "é"] + ["x"] * 500)).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r["grown_shard"] in (r["shard"], 16)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["doc_id"]: r["size"] for r in rows if r["doc_id"] < 2} == {0: 1, 1: 3}


def test_language_of_held_out_and_switching_text():
    # Made-up words: each language has its own syllables.
    rng, syllables = random.Random(3), {"x": ["tha", "ing", "er"], "y": ["ção", "ei", "lh"]}
    text = {k: lambda n, s=s: ["".join(rng.choices(s, k=rng.randint(1, 3))) for _ in range(n)] for k, s in syllables.items()}
    model = language_id.fit_language_model([(k, text[k](40)) for k in "xy" for _ in range(40)], rounds=25)
    languages, scores = model.predict([" ".join(text["x"](90)), " ".join(text["y"](9)), None, "12 !", " ".join(text["x"](60) + text["y"](20))])
    assert languages == ["x", "y", "und", "und", "x"]
    assert scores[0] > 0.95 and scores[2:4] == [0.0, 0.0] and 0.65 < scores[4] < 0.85


def test_kneser_ney_is_a_distribution(spark):
    text = "the cat sat on the mat. " * 20 + "A dog ran 12 miles, é!"
    ngrams, n = np.unique(quality_model.ngram_ids(text), return_counts=True)
    rows = spark.createDataFrame([("trusted", int(g), int(c)) for g, c in zip(ngrams, n)], "model string, ngram bigint, n bigint")
    model = quality_model.kneser_ney(rows).toPandas().sort_values("ngram")
    symbols = np.arange(quality_model.SYMBOLS) + 2
    for context in {int(ngrams[0]) >> quality_model.BITS, int(ngrams[-1]) >> quality_model.BITS, quality_model.ngram_ids("zzzz")[-1] >> 15}:
        chances = np.exp(quality_model.log_chances(context << quality_model.BITS | symbols, *(model[c].to_numpy() for c in ("ngram", "own", "left"))))
        assert math.isclose(chances.sum(), 1, rel_tol=1e-6) and (chances > 0).all()


def test_quality_rejects_unlike_and_toxic_text(spark):
    # Made-up words; "zarquon" stands for an insult.
    rng, words = random.Random(8), ["tha", "ing", "er", "the", "of", "and", "route"]
    clean = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    texts = [t + " zarquon " + t if i % 10 == 3 else t for i, t in enumerate(clean)] + ["#$%^ QQ!! " * 30, None, ""]
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 3)) for i in range(200)] + [(5, 1, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in quality_model.score_quality(documents(spark, texts), labels).collect()}
    assert len(kept) == len(texts) and not any(kept[i] for i in (*range(3, 300, 10), 300, 301, 302))
    assert sum(kept[i] for i in range(300) if i % 10 != 3) >= 0.95 * 270


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"t{int(rng.paretovariate(0.7))}" for _ in range(200)], k=rng.randint(1, 60))) for _ in range(400)] + [None, ""]
    rows = documents(spark, texts)
    queries = rows.where("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    got = defaultdict(list)
    for r in search.search_documents(rows, queries, k=5, query_block=3).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["score"])
    bags = [Counter(re.findall(r"\S+", t or "")) for t in texts]
    frequency, mean = Counter(w for b in bags for w in b), sum(b.total() for b in bags) / len(bags)
    for query, scores in got.items():
        every = sorted((sum(n * math.log(1 + (len(bags) - frequency[w] + .5) / (frequency[w] + .5)) * b[w] * 2.2
                            / (b[w] + 1.2 * (.25 + .75 * b.total() / mean)) for w, n in bags[query].items()) for b in bags), reverse=True)
        assert np.allclose(scores, [s for s in every[:5] if s > 0])


class CountingModel:
    """Names as language the number of texts that it was given together."""

    def predict(self, texts):
        return [str(len(texts))] * len(texts), [1.0] * len(texts)

    def forget(self):
        pass


def test_few_texts_at_a_time_are_read_for_their_language(spark):
    rows = documents(spark, ["one text", None] * 500).coalesce(1)
    together = [int(r["n"]) for r in language_id.with_language(rows, CountingModel()).selectExpr("_language.lang_pred AS n").collect()]
    assert len(together) == 1000 and max(together) <= 64


def test_a_shard_scores_many_queries_at_once(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"t{int(rng.paretovariate(0.7))}" for _ in range(300)], k=rng.randint(1, 60))) for _ in range(900)]
    texts[500:600] = [texts[7]] * 100  # copies tie and are found by their ids
    bags = [Counter(search.term_hashes(t).tolist()) for t in texts]
    frequency, mean = Counter(t for b in bags for t in b), sum(b.total() for b in bags) / len(bags)
    queries = [{"query_id": i, "terms": sorted(bags[i]), "dfs": [frequency[t] for t in sorted(bags[i])],
                "weights": [bags[i][t] * math.log(1 + 900 / frequency[t]) for t in sorted(bags[i])]} for i in range(0, 900, 5)]
    index = search.build_shards(documents(spark, texts).coalesce(1)).toArrow().combine_chunks().to_batches()[0]
    assert index.num_rows == 1
    parts = list(search.Shard.load(index, 0, mean).best(search.Questions.of(queries, 900), 4))
    assert len(parts) == -(-len(queries) // search.TOGETHER)
    got = defaultdict(list)
    for hits in parts:
        for query, doc_id, score in zip(*hits):
            got[query].append((-score, doc_id))
    for q in queries:
        every = sorted((-round(sum(w * b[t] * 2.2 / (b[t] + 1.2 * (.25 + .75 * b.total() / mean))
                                   for t, w in zip(q["terms"], q["weights"])), 9), i) for i, b in enumerate(bags))
        assert [d for _, d in got[q["query_id"]]] == [d for s, d in every[:4] if s < 0]
        assert np.allclose([s for s, _ in got[q["query_id"]]], [s for s, _ in every[:4] if s < 0])


@pytest.mark.parametrize("operator", [
    packing.pack_documents, similarity_join.similar_components, similarity_join.keep_one_of_each, license_scan.scan_licenses,
    secret_scan.secret_report, mixing.mix_counts, mixing.mix_documents, sharding.shard_documents, language_id.identify_languages])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_empty_embeddings_quality_and_search(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embedding_links.link_embeddings(vectors).count() == 0
    assert quality_model.score_quality(none, labels).count() == 0
    assert search.search_documents(none, none.selectExpr("doc_id AS query_id", "text")).count() == 0


def test_ngram_levels_rank_the_counts_over_all_partitions(spark):
    texts = ["one two three", "one two four", "one two three four", None, "five"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    counts = np.zeros(1000, np.int64)
    for text in texts:
        np.add.at(counts, similarity_join.counter_of(similarity_join.shingle_hashes(text, 2), 1000), 1)
    levels = similarity_join.ngram_levels(rows, 2, counters=1000)
    assert levels.tolist() == np.unique(counts, return_inverse=True)[1].tolist()
