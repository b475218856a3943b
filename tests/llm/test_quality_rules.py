"""The n-gram model against a plain one, and its verdict in small languages and other alphabets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from lumen.llm import quality_rules


def symbols(text):
    plain = "".join("0" if c in "0123456789" else " " if c in "\t\n\v\f\r" else c.lower() if c.isascii() else c for c in text)
    return np.frombuffer(plain.encode("utf-16-le"), "<u2").tolist()


def plain_model(texts, order=quality_rules.ORDER):
    """Interpolated modified Kneser-Ney by dictionaries; returns the probability of a symbol after others."""
    counts = [Counter() for _ in range(order)]
    for text in texts:
        row = [0x20] * (order - 1) + symbols(text)
        counts[-1].update(tuple(row[k : k + order]) for k in range(len(row) - order + 1))
    for n in range(order - 2, -1, -1):
        counts[n].update(gram[1:] for gram in counts[n + 1])
    discounts, follow = [], []
    for table in counts:
        discounts.append(quality_rules._discounts(np.array(list(table.values()), float)))
        follow.append(defaultdict(list))
        for gram, many in table.items():
            follow[-1][gram[:-1]].append(many)

    def probability(gram):
        if not gram:
            return 1 / quality_rules.UNITS
        n = len(gram) - 1
        after = follow[n].get(gram[:-1])
        if after is None:
            return probability(gram[1:])
        less = lambda c: discounts[n][min(c, 3)]
        own = counts[n][gram]
        return (own - less(own) + sum(map(less, after)) * probability(gram[1:])) / sum(after)

    return probability


def test_model_equals_a_plain_one(spark):
    texts = ["the cat sat on the mat", "Кот и кит", "", None, "é É 漢字 1.5 % the\tcat", "ааааа"]
    model = quality_rules.fit_gram_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    probability = plain_model([t or "" for t in texts])
    asked = ["the dog", "кит", "unseen Ω", "x"]
    codes, first = quality_rules.gram_codes(pa.array(asked))
    assert np.diff(first).tolist() == [len(t) for t in asked]
    want = [np.log(probability(tuple(([0x20] * 3 + symbols(t))[k : k + 4]))) for t in asked for k in range(len(t))]
    assert np.allclose(model.log_probabilities(codes), want, atol=1e-5)


def test_letters_of_other_alphabets_stay_apart():
    codes, first = quality_rules.gram_codes(pa.array(["漢", "字", "E", "F", ",", ";", "😀"]))
    assert len(set(codes[:6].tolist())) == 6
    assert np.diff(first).tolist() == [1, 1, 1, 1, 1, 1, 2]


def sentences(draw, letters, many=80):
    """Made-up text in which each word's letters follow one another in few ways."""
    stems = ["".join(letters[(k * 7 + j * 3) % len(letters)] for j in range(3 + k % 4)) for k in range(40)]
    return " ".join(draw.choice(stems) + draw.choice(stems) for _ in range(many))


def test_small_languages_repeated_pages_and_junk(spark):
    draw = random.Random(3)
    latin, cyrillic = "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя"
    page = sentences(draw, latin)
    texts = [("two", sentences(draw, latin)) for _ in range(2)]
    texts += [("page", page)] * 6 + [("page", sentences(draw, latin)) for _ in range(5)]
    texts += [("big", sentences(draw, latin)) for _ in range(60)] + [("ru", sentences(draw, cyrillic)) for _ in range(60)]
    clean = len(texts)
    texts += [("ru", " ".join("".join(draw.choice(cyrillic) for _ in range(8)) for _ in range(80))) for _ in range(4)]
    docs = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(texts)], "doc_id int, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_texts(docs).collect()}
    assert all(kept[k] for k in range(13))
    assert sum(kept[k] for k in range(clean)) >= 0.95 * clean
    assert not any(kept[k] for k in range(clean, len(texts)))
    assert all(r.kept for r in quality_rules.judge_texts(docs.where("lang = 'two'")).collect())
    assert quality_rules.judge_texts(docs.limit(0)).count() == 0
