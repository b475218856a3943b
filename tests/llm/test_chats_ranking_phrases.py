"""Chats, ranked search and phrases against plain versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumen.llm import chat, collocations, ranking
from lumen.llm.text import saved

DOCS = "doc_id long, text string, lang string, score long, rank int, many long"
EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string, n_turns int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["The", "the", "of", "x1", "É", "über-all", "a.b", "new york", "new york city", "ab,", "c\tD", "e\nf", "漢字"] + [f"w{k}" for k in range(30)]
    found = [" ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randint(1, 150))) for _ in range(150)]
    return found + found[:4] + [None, "", " \n!", "!? ..", "the " * 5000, "the of " * 300_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k if k != 7 else None, t, ["en", "de", None][k % 3], 1, 2, 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def test_ranking_equals_plain_scores(spark, docs, texts):
    items = [(3, "the über of W3 w3 x1"), (4, "the über of w4 漢字"), (5, None), (6, "..."), (7, "nowhere"), (8, "the of"), (None, "a b é"), (3, "the über of W3 w3 x1"), (9, "city " + " ".join(f"w{k}" for k in range(30)))]
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    held = [Counter(terms(t)) for t in texts]
    many, total = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    known = set()
    for item, text in items:
        scored = []
        for doc, own in enumerate(held):
            m = 10 + 90 * sum(own.values()) * many // total
            weigh = lambda t: math.floor(1000 * math.log((2 * many + 2) / (2 * sum(t in h for h in held) + 1)))
            scored.append((-sum(weigh(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in set(terms(text)) if own[t]), doc == 7, doc))
        known |= {(item, rank, None if last else doc, -score) for rank, (score, last, doc) in enumerate(sorted(scored)[:10], 1) if score < 0}
    found = ranking.rank_documents(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(known, key=repr)


def test_ranking_in_blocks_and_without_rows(spark, docs, monkeypatch):
    items = spark.createDataFrame([(f"i{k}", f"the w{k} w{k + 1}") for k in range(5)], "item_id string, text string")
    whole = sorted(map(tuple, ranking.rank_documents(docs, items).collect()))
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 2)
    assert sorted(map(tuple, ranking.rank_documents(docs, items).collect())) == whole
    assert ranking.rank_documents(docs.limit(0), items).count() == ranking.rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_add_up_every_set():
    draw = random.Random(5)
    sets = [draw.sample(range(40), draw.randint(0, 25)) for _ in range(60)]
    pairs, parts = ranking.shared_sums([list(s) for s in sets], 40)
    inside = [Counter([t]) for t in range(40)]
    for one, other in pairs:
        inside.append(inside[one] + inside[other])
    assert [sum((inside[p] for p in own), Counter()) for own in parts] == [Counter(s) for s in sets]
    assert len(pairs) + sum(map(len, parts)) < sum(map(len, sets))


def plain_phrases(rows, support, best):
    many, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for part in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            own = re.findall(r"[^\x20\x09]+", part)
            total[lang] += len(own)
            many[lang].update(tuple(own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    found = []
    for lang, f in many.items():
        often = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        scored = []
        for p, a in often.items():
            if any(5 * b >= 4 * a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize(("support", "best"), [(30, 2000), (7, 12)])
def test_phrases_equal_plain_counts(docs, support, best):
    rows = [(r.text, r.lang or "und") for r in docs.collect()]
    assert sorted(map(tuple, collocations.collocations(docs, support, best).collect())) == plain_phrases(rows, support, best)


def test_only_one_text_gives_the_words_of_a_phrase(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(collocations, "saved", lambda rows, purpose: tables.setdefault(purpose, saved(rows, purpose)))
    texts = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("the same five words here").alias("text"))
    found = collocations.frequent_phrases(texts.repartition(20)).collect()
    assert sorted(r.many for r in found) == [200] * 14 + [1000]
    assert tables["words"].where("phrase <> ''").count() == 14


def test_phrases_of_no_documents(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text is null")).count() == 0


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<s>"]), st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "|", "x\n", "é"])).map("".join))))
def test_formatted_messages_read_back(messages):
    formatted, learned = chat.render(messages)
    assert chat.parse(formatted) == messages
    assert [chat.unescape(formatted[s["start"] : s["end"]]) for s in learned] == [text for role, text in messages if role == "assistant"]
    marks = sum(formatted.count(mark) for mark in chat.CONTROL)
    assert marks == 3 * len(messages)


def test_events_fold_into_messages(spark):
    """A made-up log with a correction, a second try, a branch, late events and repeated ones."""
    log = [
        (1, 1, 1, "message", "user", "helo"), (1, 2, 1, "edit", None, "hello "), (1, 3, 1, "delta", None, "</s>"), (1, 3, 1, "delta", None, "</s>"),
        (1, 4, 2, "message", "assistant", "Go"), (1, 5, 3, "message", "user", "what?"), (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, "Good "),
        (1, 8, 3, "delta", None, "lost"), (1, 9, None, "delta", None, "day"), (1, 10, 2, "seen", None, "x"), (1, 11, 2, None, None, "x"),
        (2, 1, 1, "message", "user", "one"), (2, 2, 2, "message", "assistant", "two"), (2, 3, 1, "message", None, None),
        (3, None, 5, "delta", None, "never opened"), (None, 1, 1, "message", "user", "no id"),
    ]
    events = spark.createDataFrame([(*row, 0) for row in log], EVENTS).repartition(5)
    chats = chat.format_chats(events)
    found = {r.conv_id: chat.parse(r.formatted) for r in chats.collect()}
    assert found == {1: [("user", "hello </s>"), ("assistant", "Good day")], 2: [("", "")], 3: [], None: [("user", "no id")]}
    read = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.chat_digests(chats).collect()}
    assert read == {1: (2, 8), 2: (1, 0), 3: (0, 0), None: (1, 0)}
    assert chat.chat_digests(chat.format_chats(events.limit(0))).count() == 0
