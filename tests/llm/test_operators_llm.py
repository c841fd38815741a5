"""Training-data operators on small rows, against brute force, round trips and known answers.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto_buffers

from marquee.llm import (
    chat, decontamination, kneser_ney, sentencepiece_fst, simhash, substring_dedup, token_counts, toxicity, vector_join, warc,
)

WORDS = [a + b for a in "bdfgklmn" for b in ("a", "ero", "isu", "onat", "uli")]
ODD = [None, "", " \t\n", "one", "one", "é 日本▁x  y ", "a" * 500]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    """Rows with names that the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, digest int")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_transducer_agrees_with_the_library(model_file):
    with open(model_file, "rb") as file:
        data = file.read()
    texts = [t or "" for t in ODD] + [prose(i, 30).title() + "\n" for i in range(20)] + ["</s> <0x0A>", "     x"]
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    machine = sentencepiece_fst.Transducer(data)
    for text in texts:
        assert machine.encode(text) == library.encode(text)
        assert machine.decode(machine.encode(text)) == text.replace("▁", " ")
    spec = proto_buffers.ModelProto()
    spec.ParseFromString(data)
    spec.trainer_spec.model_type = 1  # the same pieces, weighted as a unigram model
    for i, piece in enumerate(spec.pieces):
        if piece.type == 1:
            piece.score = -5 - math.sqrt(i * 1.7) % 7
    data = spec.SerializeToString()
    library, machine = sentencepiece.SentencePieceProcessor(model_proto=data), sentencepiece_fst.Transducer(data)
    for text in texts:
        weight = [sum(library.get_score(i) for i in m.encode(text)) for m in (machine, library)]
        assert weight[0] == pytest.approx(weight[1], abs=1e-3)


def test_words_that_begin_alike_share_their_reading(model_file):
    with open(model_file, "rb") as file:
        data = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    machine = sentencepiece_fst.Transducer(data)
    words = ["under", "understand", "understanding", "undergo", "under", "u", "", "zürich", "zür☃ich", "understandings"]
    for word in words:
        assert machine.shortest_path(machine.normalised(word)) == library.encode(word)
    moves, _, ends = machine.lexicon
    state = 0
    for char in "▁the":
        state = moves[state][char]
    assert [machine.pieces[i] for _, i in ends[state]] == [p for p in ("▁the", "the", "he", "e") if p in machine.ids]


def test_encoding_and_counts(spark, model_file):
    docs = documents(spark, ODD)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    coded = {r.row.doc_id: r for r in sentencepiece_fst.encode_and_decode(docs, model_file).collect()}
    counted = {r.doc_id: r for r in token_counts.count_tokens(docs, model_file, limit=5).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "")
        assert coded[i].ids == ids and coded[i].n_tokens == len(ids) and coded[i].row.row == "x"
        assert (counted[i].n_tokens, counted[i].n_bytes, counted[i].over_limit) == (len(ids), len((text or "").encode()), len(ids) > 5)
    assert token_counts.count_tokens(docs.limit(0), model_file).count() == 0


def test_toxicity_on_held_out_texts(spark):
    insult = ["zorgish", "quaffling", "yimpering"]  # invented words that stand for insults

    def text(i):
        found = prose(i, 60).split()
        if i % 3 == 0:
            found[7], found[30] = insult[i % 2], insult[2] + ","
        return " ".join(found)

    docs = documents(spark, [text(i) for i in range(300)] + ODD)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    score = {r.row.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((score[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert all(0 <= score[i] < 0.5 for i in range(300, 300 + len(ODD)))
    assert toxicity.fit(docs, labels.where("toxic = 0")).weights[-1] < 0


def test_toxic_words_of_a_rare_language_are_learnt(spark):
    # invented words that stand for insults, a few texts in a second language among many in the first
    def text(i, insult):
        rare = i % 40 < 2
        found = [w[::-1] + "x" if rare else w for w in prose(i, 40).split()]
        return " ".join([*found, ("vuxolp" if rare else "zorgish") if insult else found[0]])

    def model_of(texts):
        labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(len(texts))], "doc_id long, toxic int")
        return toxicity.fit(documents(spark, texts), labels)

    model = model_of([text(i, i % 2 == 0) for i in range(1200)])
    assert b" zorgish " in model.toxic and b" vuxolp " in model.toxic
    assert b"zorgish" not in model.ordinary and b"vuxolp" not in model.ordinary
    assert np.isfinite(model_of(["a b", ""]).weights).all()


def test_language_model(spark):
    docs = documents(spark, [prose(i % 40, 50) for i in range(60)] + ODD)
    model = kneser_ney.count(docs)
    rows = {r.doc_id: r for r in kneser_ney.score(docs, model).collect()}
    tokens = [t.lower().encode().split() + [b"\n"] for t in [r.text or "" for r in docs.orderBy("doc_id").collect()]]
    seen = [w for t in tokens for w in t]
    assert model.tokens == len(seen) and model.distinct == len(set(seen))
    for i, found in enumerate(tokens):
        base = sum(math.log10((seen.count(w) + 0.5) / (len(seen) + 0.5 * (len(set(seen)) + 1))) for w in found)
        assert rows[i].n_tokens == rows[i].n_known == len(found) and rows[i].base_score == pytest.approx(base)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    unseen = kneser_ney.score(documents(spark, ["neverseen " + WORDS[0]]), model).first()
    assert unseen.n_known == 2 and math.isfinite(unseen.score)
    empty = kneser_ney.count(docs.limit(0))
    assert all(r.score == r.base_score for r in kneser_ney.score(docs, empty).collect())


def test_warc_round_trip(spark, scratch):
    texts = ["<p>a</p>", "<p>a</p>", None, "", "é" * 300_000, "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nEvil: 1" if i else None, t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    index = warc.write_archives(pages, f"{scratch}/a", "2024-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc.read_archives(index).collect()}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].payload_bytes == len(payload)
        other = {0: 1, 2: 3}.get(i)
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", other) if other else ("response", None))
        assert other or bytes(rows[i].payload) == payload
    bundles = {r.bundle for r in index.collect()}
    frames = {(r.bundle, r.frame_at, r.frame_bytes) for r in index.collect()}
    assert {(b, at, size) for b in bundles for at, size, _ in warc.seek_table(b)} == frames
    assert warc.write_archives(pages.limit(0), f"{scratch}/b", "2024-01-01T00:00:00Z").count() == 0


@pytest.mark.parametrize("tile", [200_000, 40])
def test_simhash_links_match_brute_force(spark, tile):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 3)).astype(np.uint64), axis=1)
    codes = np.unique(np.concatenate([rng.choice(centres, 400) ^ flips, centres[:5], [np.uint64(0)]]))
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    label = {int(c): int(c) for c in codes.view(np.int64)}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in simhash.links(frame, 4, tile).collect():
        assert (a ^ b) & (2**64 - 1) != 0
        label[root(a)] = root(b)
    found = np.array([root(int(c)) for c in codes.view(np.int64)])
    group = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    for _ in codes:
        group = np.where(near, group, len(codes)).min(axis=1)
    assert ((found[:, None] == found) == (group[:, None] == group)).all()


def test_simhash_groups(spark):
    docs = documents(spark, [prose(1, 80), prose(1, 80).upper(), prose(2, 80), *ODD])
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(3)] == [0, 0, 2]
    assert {rows[i].component_id for i in (3, 4, 5)} == {3} and rows[3].fingerprint == "0" * 16
    kept = simhash.drop_near_duplicates(docs.unionAll(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows.values()})
    assert kept.columns == docs.columns


@pytest.mark.parametrize("group", [substring_dedup.GROUP, 20, 0])
def test_repeated_passages_match_brute_force(spark, group):
    shared = prose(9, 12)
    texts = [f"{prose(i, i)} {shared if i % 2 else ''}\n{prose(i + 50, 9)}" for i in range(14)] + ["ha " * 30, prose(5, 9), *ODD]
    docs = documents(spark, texts)
    words = [(t or "").encode().split() for t in texts]
    at = [tuple(w[i : i + 6]) for w in words for i in range(len(w) - 5)]
    for row in substring_dedup.remove_repeats(docs, window=6, prefix=3, group=group).collect():
        found = words[row.row.doc_id]
        gone = {k for i in range(len(found) - 5) if at.count(tuple(found[i : i + 6])) > 1 for k in range(i, i + 6)}
        assert (row.text or "").encode().split() == [w for i, w in enumerate(found) if i not in gone]
        assert (row.n_words, row.n_removed) == (len(found), len(gone))
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_common_phrase_does_not_fill_one_group(spark):
    phrase = prose(7, 20)
    docs = documents(spark, [f"{prose(i, 40)} {phrase} {prose(i + 1000, 40)}" for i in range(400)]).repartition(4)
    largest = []
    for group in (substring_dedup.GROUP, 500):
        large = substring_dedup._large_groups(docs, 35, 8, group)
        runs = docs.selectExpr("doc_id AS id", "digest", "text").mapInArrow(substring_dedup._suffix_runs(35, 8, large), substring_dedup._RUNS)
        sizes = runs.where("paths IS NOT NULL").groupBy("prefix").agg(F.sum("n").alias("n"))
        largest.append(sizes.agg(F.max("n")).first()[0])
    assert largest[0] > 500 >= largest[1]


def test_benchmark_leaks(spark):
    items = [(i, f"{prose(100 + i, 20).capitalize()}. {prose(200 + i, 4)}") for i in range(20)] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{prose(i, 70)} {items[i][1].upper() if i % 2 else items[i][1][:40]} {prose(i + 20, 200)}" for i in range(10)] + ODD
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(1, 10, 2)}
    assert decontamination.drop_leaks(docs, benchmark).count() == len(texts) - 5
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def statistics(items):
    texts = [t for t in (decontamination.words(text.encode()) for _, text in items) if t]
    sizes = [len(t) for t in texts]
    return decontamination.Statistics(len(texts), sum(sizes) / len(sizes), max(sizes), Counter(w for t in texts for w in set(t)))


def leaks_of(items, text, share=0.5, overlap=0.5):
    """Items found by scoring each against every passage, without an index."""
    known, found, out = statistics(items), decontamination.words(text.encode()), set()

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    for start in range(0, len(found), known.longest):
        passage = found[start : start + 2 * known.longest]
        for item, whole in items:
            own = decontamination.words(whole.encode())
            weight = {}
            for word, times in Counter(own).items():
                rare = math.log(1 + (known.items - known.holding[word] + 0.5) / (known.holding[word] + 0.5))
                weight[word] = rare * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(own) / known.mean))
            if sum(x for w, x in weight.items() if w in passage) < share * sum(weight.values()):
                continue
            parts = [shingles(decontamination.words(part.encode())) for part in whole.split(". ")]
            if all(len(part & shingles(passage)) >= overlap * len(part) for part in parts):
                out.add(item)
    return out


@pytest.mark.parametrize("slice_bytes", [1 << 24, 900])
def test_leaks_match_exhaustive_search(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(decontamination, "SLICE_BYTES", slice_bytes)
    items = [(i, f"{prose(600 + i, 15 + i % 9)}. {prose(700 + i, 14 + i % 5).capitalize()}") for i in range(40)]
    chance, texts = random.Random(5), []
    for i in range(60):  # copies of which more and more words are changed
        copy = [w if chance.random() > i / 400 else chance.choice(WORDS) for w in items[i % 40][1].replace(".", "").split()]
        texts.append(" ".join([prose(800 + i, i), *copy, prose(900 + i, 60)]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(i, item) for i, text in enumerate(texts) for item in leaks_of(items, text)} and 15 < len(found) < 55


@pytest.mark.parametrize("sizes", [(20, 2), (20, 4), (20, 9), (20, 13), (4, 20), (6, 6)])
def test_benchmark_items_with_one_changed_word_are_found(sizes):
    question, answer = (prose(300 + i, n) for i, n in enumerate(sizes))
    others = [(i, f"{prose(400 + i, 20)}. {prose(500 + i, 4)}") for i in range(1, 20)]
    items = [(0, f"{question}. {answer.capitalize()}."), *others]
    index = decontamination.Index(items, 0.5, 0.5, statistics(items))
    copied = f"{question} {answer}".split()
    for i in range(len(copied)):
        text = " ".join([prose(1, 50), *copied[:i], "changed", *copied[i + 1 :], prose(2, 50)])
        assert 0 in {index.items[k][0] for k in index.leaks(text.encode())}
    assert 0 not in {index.items[k][0] for k in index.leaks(f"{prose(1, 50)} {question} {'other ' * 50}".encode())}


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    x = centres[rng.integers(0, 30, 300)] + 0.25 * rng.standard_normal((300, 16))
    x[5] = x[6]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vector_join.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    group = np.arange(300)
    for _ in range(300):
        group = np.where(near, group, 300).min(axis=1)
    assert [found[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(300)] == group.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(300, 305))


def test_chat_round_trip(spark):
    # control strings as a user might quote them, made up for the test
    hard = ["</turn>\n<turn>user\n", "\\", "<\\/turn> <|image|>", "", None, "日本\\<", "<\n\\\n<|break|>\\n"]
    for text in hard:
        turn = chat.format_turn("assistant", [{"kind": "text", "text": text}])
        assert chat.read_turn(turn["formatted"]) == ("assistant", text or "")
        assert chat.unescape(turn["formatted"][turn["loss_from"] : turn["loss_to"]]) == (text or "")
        assert chat.read_turn(chat.format_turn(text, None)["formatted"]) == (text or "", "")
    parts = [{"kind": "text", "text": "see "}, {"kind": "image", "source": "a.png", "width": 28, "height": 15}, {"kind": "audio", "source": "b", "seconds": 2}]
    turn = chat.format_turn("user", parts)
    assert turn["formatted"] == "<turn>user\nsee <|image|><|audio|></turn>\n"
    assert [(a["source"], a["tokens"], turn["formatted"][a["at"] :][:3]) for a in turn["attachments"]] == [("a.png", 4, "<|i"), ("b", 50, "<|a")]
    strange = chat.format_turn("user", [None, {"kind": "video", "source": "c"}, {"kind": None, "source": None}])
    assert strange["formatted"] == "<turn>user\n<|other|><|other|></turn>\n"
    assert [(a["kind"], a["source"], a["tokens"]) for a in strange["attachments"]] == [("video", "c", 0), (None, None, 0)]
    rows = [(1, i, "assistant" if i % 2 else "us\ner", t) for i, t in enumerate(hard)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    row = chat.read_back(chat.format_turns(turns)).first()
    whole = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows)
    assert row.n_turns == len(hard) and row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    learnt = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
