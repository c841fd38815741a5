"""The language model against a plain count of every sequence."""

import math
import random
from collections import Counter, defaultdict

import pytest

from marquee.llm import kneser_ney

BEGIN, END = "<begin>", "<end>"


def discounts(counts):
    n = [sum(c == i for c in counts) + 0.5 for i in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.05) for i in (1, 2, 3)]


def plain_model(texts, order):
    """Probability of a word after a history, counted without shortcuts."""
    raw = Counter()
    for words in texts:
        padded = [BEGIN] * (order - 1) + words + [END]
        raw.update(tuple(padded[i : i + order]) for i in range(len(words) + 1))
    levels = {order: raw}
    for n in range(order - 1, 0, -1):
        before = defaultdict(set)
        for gram in levels[n + 1]:
            before[gram[1:]].add(gram[0])
        levels[n] = {
            g: sum(c for whole, c in raw.items() if whole[-n:] == g) if g[0] == BEGIN else len(seen)
            for g, seen in before.items()
        }
    steps = {n: discounts(level.values()) for n, level in levels.items()}

    def chance(history, word):
        n = len(history) + 1
        level, step = levels[n], steps[n]
        after = {g: c for g, c in level.items() if g[:-1] == history}
        total, own = sum(after.values()), level.get((*history, word), 0)
        left = sum(step[min(c, 3) - 1] for c in after.values()) / total if total else 1
        share = (own - step[min(own, 3) - 1]) / total if own else 0
        if n == 1:
            return share if own else left
        return share + left * chance(history[1:], word)

    return chance


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_a_plain_count(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "MERGE", 50)
    deal = random.Random(order)
    texts = [" ".join(deal.choices("abcdefgh", [9, 5, 4, 3, 2, 1, 1, 1], k=deal.randrange(12))) for _ in range(60)]
    texts += [texts[0], None, "", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    new = spark.createDataFrame([(100, "a b new c a b"), (101, "h h h h"), (102, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in kneser_ney.score(docs.union(new), kneser_ney.count(docs, order)).collect()}
    chance = plain_model([(t or "").split() for t in texts], order)
    for key, text in [*enumerate(texts), *((r.doc_id, r.text) for r in new.collect())]:
        padded = [BEGIN] * (order - 1) + (text or "").split() + [END]
        want = sum(math.log10(chance(tuple(padded[i - order + 1 : i]), padded[i])) for i in range(order - 1, len(padded)))
        assert found[key].score == pytest.approx(want), text


def test_longer_histories_know_repeated_texts_better(spark):
    deal = random.Random(1)
    texts = [" ".join(deal.choices([f"w{i}" for i in range(50)], k=80)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    totals = [kneser_ney.score(docs, kneser_ney.count(docs, order)).groupBy().sum("score").first()[0] for order in (1, 2, 3)]
    assert totals == sorted(totals)
