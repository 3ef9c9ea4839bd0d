"""Corpus operators against brute force, their libraries and exact round trips, on small invented texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ladle.llm import queries, scoring
from ladle.llm.components import connected_components
from ladle.llm.decontamination import find_benchmark_passages
from ladle.llm.language import identify_language, train_language_trees
from ladle.llm.neardup import bag_signatures, near_duplicate_groups, weighted_shingles
from ladle.llm.neighbours import nearest_neighbours
from ladle.llm.passages import remove_repeated_passages
from ladle.llm.pieces import PieceCodec, decode_pieces, encode_and_decode_pieces, encode_pieces, read_model
from ladle.llm.quality import score_quality, train_quality_model
from ladle.llm.scoring import language_model_scores
from ladle.llm.shards import shard_by_size
from ladle.llm.tokencounts import TokenCounter, count_tokens, read_vocabulary

DOCS = "doc_id long, text string, n_words string"  # the last name clashes with names that operators use


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    from ladle.session import build_session

    s = build_session("local[8]", app_name="ladle-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    return s


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words)).capitalize() + "."


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = [" ", "  ", "a", "the ", "\n", "\t", "▁", "é", "漢", "😀", "\x00", "<|endoftext|>", "<s>", "'s", "12", ".", "ing"]
    return [None, "", " ", "aa" * 4000, *("".join(rng.choice(parts) for _ in range(rng.randint(1, 50))) for _ in range(400))]


def test_pieces_equal_the_library_and_decode():
    model = read_model(tokenizer("piece_bpe_32k.model"))
    library, texts = sentencepiece.SentencePieceProcessor(model_proto=model), [t or "" for t in odd_texts()]
    ids, counts = PieceCodec(model).encode(texts)
    want = library.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert PieceCodec(model).decode(ids, counts).to_pylist() == library.decode(want)


def test_pieces_in_one_pass_equal_those_in_two(spark):
    model = read_model(tokenizer("piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(odd_texts())], "doc_id long, text string, Piece_Ids string")
    got = encode_and_decode_pieces(docs, model).orderBy("doc_id").collect()
    assert got[0].__fields__ == ["doc_id", "text", "piece_ids", "decoded_text"]
    assert got == decode_pieces(encode_pieces(docs, model), model).orderBy("doc_id").collect()


def test_token_counts_equal_the_library():
    path, texts = tokenizer("byte_bpe_50k.json"), [t or "" for t in odd_texts()]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(read_vocabulary(path)).count(texts) == want


def brute_hits(text: str | None, items: dict[str, str], window: int) -> tuple[int, int, list[str]]:
    cut = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for name, item in items.items():
        item = cut(item)
        size = min(window, len(item))
        runs = {tuple(item[a:a + size]) for a in range(len(item) - size + 1)} if size else set()
        for a in range(len(words) - size + 1):
            if tuple(words[a:a + size]) in runs:
                hit |= set(range(a, a + size))
                found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages_equal_brute_force(spark, block_bytes):
    rng = random.Random(1)
    items = {str(i): " ".join(rng.choice("abc") for _ in range(n)) for i, n in enumerate((0, 3, 12, 13, 14, 20, 27, 40, 41, 60))}
    texts = [None, "", "!!", *(" , ".join(rng.choice("abcA") for _ in range(rng.randint(1, 90))) for _ in range(40)),
             *(f"x é {t[5:]} y" for t in items.values())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = find_benchmark_passages(docs, bench, name="found", block_bytes=block_bytes)
    assert found.columns == [*DOCS.replace(",", "").split()[::2], "found"]
    for r in found.collect():
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == brute_hits(r.text, items, 13), r.text
        assert sum(brute_hits(r.text[s.start:s.end], {}, 13)[0] for s in r.found.spans) == r.found.n_hit


def test_signatures_estimate_weighted_similarity():
    a = " ".join(["one two three"] * 30 + [f"w{i}" for i in range(150)])
    b = " ".join(["one two three"] * 12 + [f"w{i}" for i in range(150)])
    hashes, owner, times = weighted_shingles(pa.array([a, b, None]), 5)
    left, right = (Counter(dict(zip(hashes[owner == k].tolist(), times[owner == k].tolist()))) for k in (0, 1))
    marks = bag_signatures(hashes, owner, times, 3, 6000)
    assert max(times) > 8
    assert (marks[0] == marks[1]).mean() == pytest.approx((left & right).total() / (left | right).total(), abs=0.03)
    assert np.isinf(marks[2]).all()


def test_near_duplicates_and_components(spark):
    rng = random.Random(2)
    base = [sentence(rng, 120) for _ in range(6)]
    texts = [*base, *(t.replace(t.split()[60], "changed", 1) for t in base), *base[:2], None, "", "", "two words", "Two, words", "..."]
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(
        [(i, t, None) for i, t in enumerate(texts)], DOCS)).collect()}
    assert got == {i: i % 6 if i < 12 else i - 12 if i < 14 else 14 if i < 17 else 17 if i < 19 else 19 for i in range(20)}
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    assert {(r.id, r.component) for r in connected_components(chain).collect()} == {*((i, 0) for i in range(31)), (50, 50), (60, 50)}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage, own = " ".join(sentence(rng, 9) for _ in range(7)), [sentence(rng, 40) for _ in range(3)]
    rows = [(1, f"{own[0]} {passage}", ""), (2, f"{passage} {own[1]}", ""), (3, f"{own[2]}\n{passage} {passage}", ""), (4, None, ""), (5, "", "")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: own[1], 3: own[2] + "\n", 4: None, 5: ""}


def test_passages_go_from_mid_sentence(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(sentence(rng, n)[:-1].lower().split())
    passage, own = f"{words(20)}. {words(14)}. {words(20)}", [words(30) for _ in range(4)]  # no whole sentence of 25 words
    rows = [(i, f"{own[i]} {passage} {own[i + 1]}", "") for i in (0, 2)]
    got = {r.doc_id: (r.text, r.removed_words) for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: (rows[0][1], 0), 2: (f"{own[2]} {own[3]}", 54)}


def test_repeated_passages_equal_brute_force(spark):
    rng, size = random.Random(7), 6
    pool = [[rng.choice("abcdefghijklmnop") for _ in range(rng.randint(4, 40))] for _ in range(12)]
    texts = [[w for _ in range(rng.randint(0, 5)) for w in rng.choice(pool)[rng.randint(0, 3):rng.randint(4, 40)] + [rng.choice("xyz")]]
             for _ in range(80)] + [["a"] * 50, ["a"] * 30]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        gone = set()
        for a in range(len(t) - size + 1):
            window = tuple(t[a:a + size])
            gone |= set(range(a, a + size)) if window in seen else set()
            seen.add(window)
        want[i] = [w for a, w in enumerate(t) if a not in gone], len(gone)
    docs = spark.createDataFrame([(i, " ".join(t), "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.text.split(), r.removed_words) for r in remove_repeated_passages(docs, min_words=size).collect()}
    assert got == want
    assert 0 < sum(n for _, n in want.values()) < sum(map(len, texts))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 50 == 0 else "same text" if i % 3 == 0 else "é" * (i * 37 % 400), "") for i in range(3000)]
    got = shard_by_size(spark.createDataFrame(rows, DOCS)).toPandas()
    assert sorted(got["doc_id"]) == list(range(3000))
    assert got["size"].sum() == sum(len((t or "").encode()) + 1 for _, t, _ in rows)
    sizes = got.groupby("shard")["size"].sum()
    groups = got.groupby("text_crc32").agg({"size": "sum", "shard": "nunique"})
    assert set(groups["shard"]) == {1}  # so borders lie half a group off at most
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= groups["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_neighbours_reach_recall_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 8)).round(3)
    points[100:900] = points[100]  # a vector that most rows share
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    assert set(got["query_id"]) == set(range(0, 1500, 20))
    hits = 0
    for q, g in got.sort_values("rank").groupby("query_id"):
        exact = points @ points[q]
        best = [i for i in np.lexsort((np.arange(1500), -exact.round(9))) if i != q][:20]
        hits += len(set(best) & set(g["vec_id"]))
        assert len(g) == 20 and np.allclose(exact[g["vec_id"]], g["score"])
    assert hits >= 0.9 * 20 * 75


def test_empty_tables_and_null_columns(spark):
    docs = spark.createDataFrame([], DOCS)
    model, vocabulary = read_model(tokenizer("piece_bpe_32k.model")), read_vocabulary(tokenizer("byte_bpe_50k.json"))
    bench = spark.createDataFrame([(None, None)], "item_id long, text string")
    for made in (near_duplicate_groups(docs), remove_repeated_passages(docs), shard_by_size(docs), count_tokens(docs, vocabulary),
                 decode_pieces(encode_pieces(docs, model), model), find_benchmark_passages(docs, bench),
                 nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert made.count() == 0
    one = spark.createDataFrame([(1, None, None)], DOCS)
    assert count_tokens(one, vocabulary).first().n_tokens == 0
    assert encode_pieces(one, model).first().piece_ids == [2]


def test_learned_operators_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scored = score_quality(docs, train_quality_model(docs, labels.where(~held)), keep=["doc_id"])
    right = scored.join(labels.where(held), "doc_id").select(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    named = identify_language(docs.where(held), train_language_trees(docs.where(~held)))
    assert named.select(F.avg((F.col("language.name") == F.col("lang")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, ""), (2, "12 .", "")], DOCS)
    assert {r.language.name for r in identify_language(odd, train_language_trees(docs)).collect()} == {"und"}


def test_model_scores(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None)], "doc_id long, text string"))
    got = language_model_scores(docs, docs, read_model(tokenizer("piece_bpe_32k.model"))).toPandas().set_index("doc_id")
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in docs.collect()}
    seen = Counter(w for t in texts.values() for w in t)
    total = seen.total() + len(seen) + 1
    for i, t in texts.items():
        assert got.base_score[i] == pytest.approx(sum(np.log10((seen[w] + 1) / total) for w in t))
    assert (got["score"] < 0).all() and (got["n_known"] == got["n_tokens"]).all()


def test_model_scores_do_not_depend_on_where_counts_are_kept(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    model, training = read_model(tokenizer("piece_bpe_32k.model")), docs.where("doc_id % 3 <> 0")
    want = language_model_scores(docs, training, model).toPandas().set_index("doc_id").sort_index()
    monkeypatch.setattr(scoring, "FREQUENT", 50)
    got = language_model_scores(docs, training, model).toPandas().set_index("doc_id").sort_index()
    assert (got["n_known"] == want["n_known"]).all() and (got["n_known"] < got["n_tokens"]).any()
    for name in ("base_score", "score"):
        assert np.allclose(got[name], want[name], rtol=1e-5)


def test_model_learns_from_texts_outside_its_first_fit(spark):
    rng = random.Random(8)
    line = sentence(rng, 40).split()
    short = [(i, sentence(rng, 30)) for i in range(20)]
    scores = []
    for mix in (False, True):  # the same words in order or not, in texts too long for the first fit
        long = [rng.sample(line * 350, 350 * len(line)) if mix else line * 350 for _ in range(20)]
        assert len(" ".join(long[0])) > scoring.LONGEST
        training = spark.createDataFrame(short + [(100 + i, " ".join(t)) for i, t in enumerate(long)], "doc_id long, text string")
        asked = spark.createDataFrame([(1, " ".join(line))], "doc_id long, text string")
        scores.append(language_model_scores(asked, training, read_model(tokenizer("piece_bpe_32k.model"))).first().score)
    assert scores[0] > scores[1] + 0.01


def test_pipeline_tells_rows_with_odd_ids_apart(spark):
    import corpus_pipeline

    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (2, b), (2, c), (3, b), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(t for _, t in got) == sorted([a, b, c, d])
    assert {(1, a), (2, c), (None, d)} < set(got)
    two = spark.createDataFrame([(5, f"{a} {b}", 0), (5, f"{c} {b}", 0)], docs.schema)
    assert sum(r.text.count(b) for r in corpus_pipeline.cut_repeated_passages(spark, two, "").collect()) == 1


def test_pipeline_keeps_document_columns(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns[:len(docs.columns)] == docs.columns
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert kept.where("not decodes_exactly").count() == 0
    assert not kept.join(queries.benchmark_contamination(spark, folder).where("contaminated"), "doc_id").count()
