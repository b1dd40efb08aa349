"""Mixing, URL filter, language, toxicity, search, token files and language model on small made-up tables."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridflow.llm.corpus import CLEANUP_CONF
from gridflow.llm.jobs import URL_RULES, piece_vocabulary, word_tokenizer
from gridflow.llm.language_id import build_trie, forward, identify_languages, load_pieces
from gridflow.llm.language_model import _rising, _rising_bytes, score_documents
from gridflow.llm.mixing import mix_sources, poisson_counts
from gridflow.llm.token_files import canonical_codes, code_lengths, decoding_table, pack, tokenize_corpus, unpack
from gridflow.llm.toxicity import score_toxicity
from gridflow.llm.url_filter import judge_urls
from gridflow.llm.vector_search import top_products
from gridflow.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = "doc_id long, text string"


def held_out(key, fold):
    return zlib.crc32(str(key).encode()) % 5 == fold


@pytest.mark.parametrize("rate", [0.3, 4.0, 90.0])
def test_poisson_counts_have_the_right_mean_and_variance(rate):
    counts = poisson_counts(np.random.default_rng(1).integers(0, 1 << 63, 40_000).astype(np.uint64), np.full(40_000, rate))
    assert abs(counts.mean() - rate) < 0.03 * rate + 0.01 and abs(counts.var() - rate) < 0.05 * rate + 0.02


def test_mix_meets_the_target_weights(spark):
    rows = [(i, "abc def", "big" if i % 10 else "small", i) for i in range(6000)] + [(9000, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    assert mixed.columns == docs.columns
    count = Counter(r.source for r in mixed.collect())
    assert set(count) == {"big", "small"} and abs(count["big"] / count["small"] - 1) < 0.1
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(3), {"big": 1, "small": 1}).collect())
    assert mix_sources(docs.limit(0)).collect() == []


def test_mix_keeps_columns_of_any_name(spark):
    names = ["_copies", "_order", "_source", "_seed", "row", "order", "rate", "a.b"]
    docs = spark.createDataFrame([(i, "abc", "s", *(f"{n}{i}" for n in names)) for i in range(50)],
                                 ["doc_id", "text", "source", *names])
    mixed = mix_sources(docs, size=3.0)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert len(found) > 100 and set(found) <= set(docs.collect())


def test_mix_partitions_follow_its_size(spark, monkeypatch):
    monkeypatch.setattr("gridflow.llm.mixing.PARTITION_CHARS", 1000)
    docs = spark.range(2000).selectExpr("id AS doc_id", "'abcdefghi' AS text", "'s' AS source")
    assert mix_sources(docs).rdd.getNumPartitions() == 20


def test_url_rules_and_model(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"), "HTTPS://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"), "http://com": ("com", "", None, None),
        "http://x.org/a?b=http://c.com/": ("x.org", "/a", None, None), "no url": ("", "", None, None), None: ("", "", None, None)}
    rows = list(enumerate(urls)) + [(100 + k, f"http://good{k}.com/page{k}") for k in range(60)] + [(200 + k, f"http://spam{k}.net/fr/win{k}") for k in range(60)]
    rows += [(300, "http://spam7.org/fr/win7"), (301, "http://good7.org/page7")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string").withColumn("ratio", F.lit("clash")), URL_RULES).collect()}
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == verdict if verdict else found[k].verdict in ("allow", "block")
    assert (found[300].verdict, found[301].verdict) == ("block", "allow")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).collect() == []


def test_forward_sums_all_segmentations():
    trie = build_trie([b"a", b"b", b"ab", b"aba"])
    p = np.zeros((len(trie.is_piece), 1))
    node = lambda text: int(np.array([0])[0]) if not text else trie.step[node(text[:-1]), text[-1] - 97]
    for piece, value in ((b"a", 0.4), (b"b", 0.3), (b"ab", 0.2), (b"aba", 0.1)):
        p[node(piece)] = value
    data = np.frombuffer(b"abaB", np.uint8)
    found = np.exp(forward(trie, p, data, np.array([0, 3]), np.array([3, 4]))[:, 0])
    assert np.allclose(found, [0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.1, 0.3])


def test_languages_are_told_on_held_out_documents(spark):
    rng = random.Random(1)
    words = {"en": "the of and ing tion with that house river".split(), "fr": "le de et eau ment avec que maison rivière".split()}
    rows = [(i, " ".join(rng.choices(words[x], k=12)), x) for i in range(200) for x in [rng.choice(["en", "fr"])]]
    rows += [(900, None, "en"), (901, "12 !? …", "fr"), (902, "the " * 40_000, None), (903, "e" * 5000, None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), piece_vocabulary()).collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows[:200]) and all(found[i].held_out == held_out(i, 0) for i, _, _ in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[900].score == 0
    assert len(load_pieces(piece_vocabulary())) > 10_000


def test_toxic_documents_are_found_on_held_out_rows(spark):
    rng = random.Random(2)
    plain = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 8 == 0
        text = rng.choices(plain, k=60)
        if toxic:
            text[rng.randrange(60)] = "nastyword"  # stands for an insult
        rows.append((i, " ".join(text)))
        if i % 3:
            labels.append((i, int(toxic)))
    rows += [(900, None), (901, "")]
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    tested = [i for i in range(600) if found[i].held_out]
    assert sum(found[i].predicted == (i % 8 == 0) for i in tested) >= 0.95 * len(tested)
    assert found[900].predicted == found[901].predicted == 0
    assert len(found) == len(rows)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 6)) * rng.lognormal(0, 1, (400, 1))).round(2)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")]), (1150, [float("inf")] * 6)]
    whole = np.floor(vectors * 256)
    expected = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("norm", F.lit("clash"))
    for block in (64, 4096):
        assert {tuple(r) for r in top_products(frame, F.col("vec_id") % 50 == 0, block=block).collect()} == expected
    assert top_products(frame.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_codes_survive_a_round_trip():
    rng = np.random.default_rng(1)
    for symbols, bits in ((2000, 12), (3, 16), (1, 16)):
        counts = rng.zipf(1.3, symbols)
        lengths = code_lengths(counts, bits)
        assert lengths.max() <= bits and (2.0 ** -lengths[lengths > 0]).sum() <= 1
        ids = rng.integers(0, symbols, 3000).astype(np.uint32)
        payload, checkpoints = pack(ids, lengths, canonical_codes(lengths))
        assert (unpack(payload, checkpoints, len(ids), decoding_table(lengths)) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_tokenizer())
    texts = ["Don't STOP, it's 1234 o'clock!!", None, "", "<|endoftext|> <|ENDOFTEXT|>", "é́ ≠ a≠b …'s", "x" * 3000, "naïve  café au lait " * 500, "can't've'll ''s .'s a.'re"]
    found = sorted(tuple(r) for r in tokenize_corpus(spark.createDataFrame([(10 - i, t) for i, t in enumerate(texts)], TEXTS), word_tokenizer()).collect())
    start, expected = 0, []
    for doc_id, text in sorted((10 - i, t) for i, t in enumerate(texts)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    assert tokenize_corpus(spark.createDataFrame([], TEXTS), word_tokenizer()).collect() == []


def test_language_model_counts_and_held_out_gain(spark):
    rng = random.Random(3)
    follow = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    rows = []
    for i in range(300):
        text = [rng.choice("abcdefghij")]
        for _ in range(40):
            text.append(rng.choice(follow[text[-1]]))
        rows.append((i, " ".join(text).upper() if i % 2 else " ".join(text)))
    rows += [(900, None), (901, ""), (902, "never seen"), (903, "a " * 50_000)]
    tokens = {i: WORD.findall((t or "").lower()) + [None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if not held_out(i, 1) for w in t)
    n, v = sum(counts.values()), len(counts)
    frame = spark.createDataFrame(rows, TEXTS)
    found = score_documents(frame, shard_bytes=20_000, group_docs=100).collect()
    assert len(found) == len(rows)
    for r in found:
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out(r.doc_id, 1), len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9) and r.score < 0
    tested = [r for r in found if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in tested) > 0.6 * sum(r.base_score for r in tested)
    assert score_documents(frame.limit(0)).collect() == []


def test_each_previous_word_is_a_context_of_its_own(spark):
    rng = random.Random(5)
    follow = {k: rng.randrange(400) for k in range(400)}
    rows = []
    for i in range(1500):
        firsts = rng.choices(range(400), k=20)
        rows.append((i, " ".join(f"first{k} second{follow[k]}" for k in firsts)))
    found = [r for r in score_documents(spark.createDataFrame(rows, TEXTS), shard_bytes=50_000, group_docs=400).collect() if r.held_out]
    # half of the words are certain from the one before, the others are one of 400
    assert -sum(r.score for r in found) / sum(r.n_tokens for r in found) < 0.6 * math.log10(400)


def test_probabilities_of_all_texts_add_up_to_one(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("ab", [3, 1], k=rng.choice([0, 1, 1, 2])))) for i in range(2000) if not held_out(i, 1)]
    ids = (i for i in range(5000, 20_000) if held_out(i, 1))
    rows += [(next(ids), " ".join(t)) for n in range(9) for t in itertools.product("ab", repeat=n)]
    found = score_documents(spark.createDataFrame(rows, TEXTS), shard_bytes=500).collect()
    assert 0.98 < sum(10 ** r.score for r in found if r.held_out) < 1


def test_mixed_order_reaches_the_token_files(spark, scratch):
    import corpus_pipeline

    rows = [(i, f"text {i}", "small" if i % 20 == 0 else "big") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix(spark, docs, "").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    written = [r.doc_id for r in corpus_pipeline.tokenize(spark, mixed, "").orderBy("start").collect()]
    assert written == [r.doc_id for r in mixed.collect()]
    assert len(written) > len(set(written)) and sum(a == b for a, b in zip(written, written[1:])) < 10
    assert 0.45 < sum(a < b for a, b in zip(written, written[1:])) / len(written) < 0.55


def test_pipeline_stages_keep_their_columns(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0


def test_language_of_one_repeated_text_is_predicted(spark):
    """Made-up texts: a language whose every document is the same text, beside one of many texts."""
    rng = random.Random(8)
    english = ["the", "wind", "turns", "quietly", "over", "green", "hills", "and", "fields"]
    rows = [(i, " ".join(rng.choices(english, k=30)), "en") for i in range(600)]
    rows += [(i, "jesień przyszła wcześnie i drzewa żółkną nad rzeką", "pl") for i in range(600, 1600)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), piece_vocabulary(), sample=50)
    assert {(r.lang_pred == "pl") == (r.doc_id >= 600) for r in found.collect()} == {True}


def test_tables_written_on_the_way_leave_no_shuffle_files(spark, tmp_path):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    docs = spark.createDataFrame([(i, f"made up words {i} for this test") for i in range(20)], "doc_id long, text string")
    before, setting = shuffle_files(), spark.conf.get(CLEANUP_CONF)
    score_documents(docs, shard_bytes=200)  # not run yet: only its tables are written
    end = time.time() + 20
    while shuffle_files() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert spark.conf.get(CLEANUP_CONF) == setting


def test_language_model_keeps_only_the_tables_it_scores_with(spark):
    docs = spark.createDataFrame([(i, f"made up words {i} for this test") for i in range(20)], "doc_id long, text string")
    runs = Path(run_dir(spark, "language_model").removeprefix("file:")).parent
    before = set(runs.glob("*"))
    score_documents(docs, shard_bytes=200)
    (made,) = set(runs.glob("*")) - before
    assert {table.name for table in made.iterdir()} == {"counts", "totals"}


def test_ascending_ids_are_stored_as_small_steps():
    ids = np.unique(np.random.default_rng(4).integers(0, 1 << 48, 1 << 16, dtype=np.uint64))
    data = _rising_bytes(ids)
    assert (_rising(data) == ids).all() and not len(_rising(_rising_bytes(ids[:0])))
    assert len(pa.compress(data, "lz4_raw", asbytes=True)) < 0.8 * 6 * len(ids)
