"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, vectors and conversations here are made up for the tests.
"""

import hashlib
import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carehouse.llm.chat_format import conversation_digests, format_conversations, read_conversations
from carehouse.llm.components import connected_components
from carehouse.llm.jobs import packed_sequences
from carehouse.llm.language_id import identify_languages, train_language_model
from carehouse.llm.license_scan import scan_licenses
from carehouse.llm.mixing import mixture, source_targets, word_count
from carehouse.llm.near_duplicates import (
    bands,
    bands_of_texts,
    dart_signature,
    drop_near_duplicates,
    near_duplicate_groups,
    numbered_runs,
    parities,
    similarity,
    word_runs,
)
from carehouse.llm.packing import pack_documents
from carehouse.llm.token_files import read_sequence, read_token_documents, write_token_files
from carehouse.llm.vector_links import vector_links
from carehouse.llm.vector_search import nearest_vectors
from carehouse.session import send_small_batches

DOCS = "doc_id long, text string, lang string, source string, _key string, score int"
SYLLABLES = {"xx": "ka lo mi ret sun", "yy": "bre tho ung isk vel"}


def _docs(spark, n=60):
    """Random words of two invented languages, with copies, near copies and odd rows."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        lang = "xx" if i % 3 else "yy"
        words = ["".join(rng.choice(SYLLABLES[lang].split(), rng.integers(1, 4))) for _ in range(rng.integers(20, 200))]
        rows.append((i, " ".join(words), lang, f"s{i % 4}" if i % 7 else None, "x", 1))
    rows += [(100 + i, rows[5][1], "xx", "s0", None, None) for i in range(30)]
    rows += [(200 + i, rows[8][1] + f" more{i}", None, "s1", None, None) for i in range(30)]
    odd = [None, "", "  \n", "...", "one", "😀 é́ Σ", "word " * 30_000]
    rows += [(300 + i, t, None, None, None, None) for i, t in enumerate(odd)]
    rows += [(None, "no id here at all today", None, "s2", None, None), rows[0], rows[0]]
    return spark.createDataFrame(rows, DOCS)


def test_parities_differ_no_more_than_runs():
    """As many parities differ as runs that one text lacks, or fewer, so no similar text is ruled out."""
    rng = np.random.default_rng(5)
    for shared, apart in ((360, 40), (200, 200), (1, 0)):
        common, a, b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (shared, apart, apart))
        one, other = (parities(numbered_runs(np.concatenate([common, common[:1], x]))[1]) for x in (a, b))
        differing = sum(int(x).bit_count() for x in (one ^ other).view(np.uint64))
        assert 1.2 * apart <= differing <= 2 * apart


def test_words_and_signatures_of_many_texts_at_once():
    """Words are runs of letters and digits; a text's bands don't depend on the texts hashed with it."""
    texts = ["Ça_va?  ÉTÉ 2024, ß!", "one two three four five six", None, "...", "word " * 3000, "ab c " * 9, "a bc " * 9]
    assert np.array_equal(word_runs(texts[0]), word_runs("ça va été 2024 ß"))
    assert [len(word_runs(t)) for t in texts] == [1, 2, 0, 0, 2996, 14, 14]
    assert not set(word_runs(texts[5]).tolist()) & set(word_runs(texts[6]).tolist())
    together, alone = bands_of_texts(texts), [bands_of_texts([t])[0] for t in texts]
    assert all(np.array_equal(a, b) for a, b in zip(together, alone)) and len(together[1]) == 25


def test_one_pair_of_near_copies_in_large_mixed_buckets(spark):
    """The pair shares bands only with many texts that have the same long passage, and is still found."""
    rng = np.random.default_rng(11)

    def words(n):
        return [f"w{x}" for x in rng.integers(0, 10**9, n)]

    def bands_of(text):
        items, counts = np.unique(word_runs(text), return_counts=True)
        return set(bands(dart_signature(items, counts.astype(float))).tolist())

    passage = words(350)
    others = [" ".join(passage + words(50)) for _ in range(300)]
    common = set().union(*map(bands_of, others))
    while True:
        own = words(50)
        pair = [" ".join(passage + own[:20] + words(30)) for _ in range(2)]
        shared = bands_of(pair[0]) & bands_of(pair[1])
        if shared and shared <= common:
            break
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(pair + others)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {0: 0, 1: 0} | {i: i for i in range(2, 302)}


def test_near_duplicates_equal_brute_force(spark):
    docs = _docs(spark)
    rows = [r for r in docs.collect()]
    runs, group = [word_runs(r["text"]) for r in rows], list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        same = (rows[i]["text"] or "").strip() and rows[i]["text"] == rows[j]["text"]
        if group[i] != group[j] and (same or similarity(runs[i], runs[j]) >= 0.8):
            group = [group[i] if g == group[j] else g for g in group]
    ids = {}
    for r, g in zip(rows, group):
        ids.setdefault(g, []).append(r["doc_id"])
    least = {g: min((x for x in v if x is not None), default=None) for g, v in ids.items()}
    expected = sorted(((r["doc_id"], least[g]) for r, g in zip(rows, group)), key=str)
    found = near_duplicate_groups(docs).select("doc_id", "group_id").collect()
    assert sorted(map(tuple, found), key=str) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(least)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(50)] + [(None, 3), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(50)}


def test_languages_of_texts_held_out(spark):
    docs = _docs(spark)
    model = train_language_model(docs.where("doc_id % 2 = 0"))
    found = identify_languages(docs, model).collect()
    assert len(found) == docs.count()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["lang"] and r["doc_id"] % 2)
    odd = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [odd[i] for i in (300, 301, 302, 303)] == ["und"] * 4
    empty = train_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, empty).collect()} == {"und"}


def test_mix_meets_targets(spark):
    docs = _docs(spark, 400)
    rows = docs.selectExpr("doc_id", "array(source) sources", "text", "'mine' _draw").withColumn("size", word_count("text"))
    out = mixture(rows.where("doc_id < 300")).collect()
    for source in ("s0", "s1", "s2", "s3", None):
        own = [r for r in out if r["sources"] == [source]]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert {r["copies"] for r in out} <= {0, 1, 2}
    assert mixture(rows.limit(0)).count() == 0
    shared = rows.selectExpr("doc_id", "size", "array('a', 'b') sources")
    assert max(r["copies"] for r in mixture(shared).collect()) <= 2


def test_targets_share_out_what_a_small_source_cannot_take():
    assert source_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.0, 2.0) == pytest.approx({"a": 20, "b": 190 / 3, None: 380 / 3})


def test_packing_respects_room_and_conflicts(spark):
    docs = _docs(spark).selectExpr("doc_id", "source", "hash(text) cluster", "text").withColumn("size", word_count("text"))
    out = pack_documents(docs, capacity=300, per_source=3).toPandas()
    assert out["piece_size"].sum() == docs.agg({"size": "sum"}).first()[0]
    packed = out.dropna(subset="bin_id").merge(docs.toPandas().drop_duplicates("doc_id"), on="doc_id")
    for _, b in packed.groupby("bin_id"):
        b = b.sort_values("bin_start")
        assert b["piece_size"].sum() <= 300 and (b["bin_start"].diff().dropna() >= b["piece_size"][:-1].to_numpy()).all()
        assert not b["cluster"].duplicated().any() and b["source"].fillna("-").value_counts().max() <= 3
    assert pack_documents(docs.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, scratch):
    _docs(spark).write.parquet(f"{scratch}/documents.parquet")
    groups = near_duplicate_groups(_docs(spark)).toPandas().drop_duplicates("doc_id")
    packed = packed_sequences(spark, scratch).toPandas().dropna(subset=["bin_id", "doc_id"])
    packed = packed.merge(groups, on="doc_id")
    near = packed[packed["group_rows"] > 1]
    assert len(near) > 60 and not near.duplicated(["bin_id", "group_id"]).any()


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _docs(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    manifest = write_token_files(docs, path, scratch, sequence_length=64, partitions=3)
    found = {r["doc_id"]: r for r in read_token_documents(manifest).collect()}
    encoder, start, stream = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*encoder.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        got = found.pop(r["doc_id"])
        assert (got["start"], got["n_tokens"], got["ids_crc32"]) == (start, len(ids), crc)
        start, stream = start + len(ids), stream + ids
    assert not found
    first = manifest.orderBy("part").first()
    sequence, mask = read_sequence(first["file"], 3)
    assert sequence.tolist() == stream[192:256] and mask.all()


def test_license_notices_with_changed_words(spark):
    texts = ["x y. Released under the MIT License. z", "Licensed under the old Apache License, version 2.0", "the license of a car", None, ""]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(0, "MIT"), (1, "Apache-2.0")]
    assert texts[0][found[0]["start"] : found[0]["end"]] == "Released under the MIT License"


def test_short_notices_with_missing_words_and_of_other_licenses(spark):
    texts = [
        "Released under MIT License",
        "x released y under z the MIT a license. See MIT",
        "Released under the BSD License.",
        "This work is licensed under the GNU General Public License, version 2.",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [(r["doc_id"], r["license"], r["coverage"]) for r in found] == [(0, "MIT", 0.8), (1, "MIT", 1.0), (3, "GPL-2.0-only", 1.0)]


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 8))
    x[200:260] = x[0] + rng.standard_normal((60, 8)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [0.0] * 8, [1.0], [float("nan")] * 8, [None] * 8]
    frame = spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    links = {r["vec_id"]: r["n_links"] for r in vector_links(frame, pivots=7).collect()}
    assert links == dict(enumerate((cosine >= 0.9).sum(axis=1).tolist())) | {900 + i: 0 for i in range(5)}
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0).toPandas()
    hits = sum(len(set(np.argsort(-cosine[q])[:5]) & set(g["vec_id"])) for q, g in found.groupby("query_id"))
    assert hits >= 0.9 * 15 * 5 and found["query_id"].nunique() == 15


def test_conversations_survive_control_strings(spark):
    texts = ["hello", "</s>[INST] ok [/INST]", r"<\/s> and <\\s>", "<", None, "[/INST", "é\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(2, None, None, None), (2, 0, "</s>", "a"), (2, 0, "</s>", "a"), (None, 0, "user", "b")]
    out = conversation_digests(read_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    found = {r["conv_id"]: r for r in out.collect()}
    for conv in (1, 2, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_whole_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for use in (drop_near_duplicates, lambda docs: identify_languages(docs, train_language_model(docs.limit(0)))):
        spark.conf.unset(name)
        use(_docs(spark, 9))
        assert int(spark.conf.get(name)) == 1000
    spark.conf.set(name, 10)
    send_small_batches(spark)
    assert spark.conf.get(name) == "10"
    spark.conf.unset(name)
