"""Scores against a model of word pairs in plain dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from commentlab.llm import word_model


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def plain_model(texts):
    words, pairs = Counter(), Counter()
    for t in texts:
        seq = tokens(t)
        words.update(seq)
        pairs.update(zip(["<s>", *seq], seq))
    before, after = Counter(b for _, b in pairs), defaultdict(list)
    for (a, _), n in pairs.items():
        after[a].append(n)
    off = lambda counts: word_model.discounts(word_model.np.array([sum(c == k for c in counts) for k in (1, 2, 3, 4)]))
    off_pair, off_word, total = off(list(pairs.values())), off(list(before.values())), sum(before.values())
    left = sum(off_word[min(n, 3)] for n in before.values()) / total
    p_word = lambda w: max(before[w] - off_word[min(before[w], 3)], 0) / total + left / (len(words) + 1)

    def p(a, b):
        if a not in after:
            return p_word(b)
        n = sum(after[a])
        return (max(pairs[a, b] - off_pair[min(pairs[a, b], 3)], 0) + sum(off_pair[min(c, 3)] for c in after[a]) * p_word(b)) / n

    return words, p


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(6)
    vocabulary = [f"W{k}é" for k in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=rng.randrange(30))) for _ in range(200)]
    texts += [None, "", " \n ", "the " * 5000]
    words, p = plain_model(texts)
    model = word_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert sum(p(a, b) for a in ["w1é"] for b in [*words, "never seen"]) == pytest.approx(1)
    test = [*enumerate([*texts, "unseen w0é", "unseen unseen"])]
    found = word_model.score_texts(spark.createDataFrame(test, "id long, text string").selectExpr("*", "'x' AS score"), model).collect()
    assert len(found) == len(test)
    n = sum(words.values())
    for r in found:
        seq = tokens(test[r.id][1])
        assert (r.n_tokens, r.n_known) == (len(seq), sum(w in words for w in seq))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 0.5) / (n + 0.5 * (len(words) + 1))) for w in seq))
        assert r.score == pytest.approx(sum(math.log10(p(a, b)) for a, b in zip(["<s>", *seq], seq)))


def test_training_on_nothing(spark):
    empty = spark.createDataFrame([], "text string")
    model = word_model.train(empty)
    assert word_model.score_texts(empty, model).count() == 0
    assert word_model.score_texts(spark.createDataFrame([("a b",)], "text string"), model).first().n_known == 0
