"""Each operator against a plain version, on small rows that hold odd cases. All texts are made up for the tests."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from lumen.llm import compression, decontamination, language, mixing, near_duplicates, quality_rules, rans, repeated_bytes, repeated_passages, scoring, token_files
from lumen.llm.fm_index import FMIndex
from lumen.llm.markov import HiddenMarkov

WORDS = [f"wort{k}" for k in range(300)] + ["é", "THE", "the", "a.", "#!"]


def prose(seed, many):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(many))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 400)
    near = long.split()
    near[200] = "changed"
    passage = prose(2, 60)
    texts = [long, " ".join(near), long, None, "", " \n\t ", "one", "one", passage + " " + prose(3, 80), prose(4, 30) + "\n" + passage, prose(5, 3000), "line\nline\n" * 40, "ÄÖ " * 30]
    found = [(k, t, ["en", "de", None][k % 3], ["a", "b", None][k % 3], 0 if t is None else len(t), 7) for k, t in enumerate(texts)]
    return found + [(1, " ".join(near), "de", "b", 1, 7), (None, "no id " * 20, "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long").repartition(3).cache()


def words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(docs, rows, percent):
    sets = []
    for r in rows:
        w = words(r[1], True)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    known = sorted((str(r[0]), len(s), str(rows[g][0])) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicates.group_near_duplicates(docs, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == known


def test_mix_keeps_one_of_two_texts_with_four_fifths_in_common(spark):
    text = [f"w{k}" for k in range(54)]
    other = text[:20] + ["changed"] + text[21:]  # 45 of 55 shingles in common
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(other)), (3, prose(6, 54))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, data_dir()).collect()) == [1, 3]


def test_register_likelihood_tells_similar_sets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    first = np.array([0, 1000])
    of = lambda part: near_duplicates.registers(part, first)
    n = np.array([1000.0])
    assert near_duplicates.may_reach(of(keys[:1000]), of(keys[50:1050]), n, n, 85)[0]
    assert not near_duplicates.may_reach(of(keys[:1000]), of(keys[500:1500]), n, n, 85)[0]


def test_unrelated_sets_hardly_share_a_register():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 200 * 300).astype(np.uint64)
    rows = near_duplicates.registers(keys, np.arange(0, len(keys) + 1, 300))
    assert (rows[:100] == rows[100:]).mean() < 0.002


def test_markov_likelihood_sums_over_all_paths():
    model = HiddenMarkov.drawn(np.array([3.0, 1.0, 2.0]), 2)
    symbols, first = np.array([0, 2, 1, 1, 0]), np.array([0, 3, 3, 5])
    paths = lambda run: sum(
        math.prod([model.start[0][p[0]], *(model.move[a][b] for a, b in zip(p, p[1:], strict=False)), *(model.emit[s][x] for s, x in zip(p, run, strict=True))])
        for p in ([int(b) for b in f"{k:0{len(run)}b}"] for k in range(2 ** len(run)))
    )
    assert np.allclose(np.exp(model.log_likelihoods(symbols, first)), [paths([0, 2, 1]), 1.0, paths([1, 0])])


def test_markov_training_raises_likelihood():
    symbols = np.array([0, 1] * 150 + [2, 3] * 150)
    first = np.array([0, 300, 600])
    model = HiddenMarkov.drawn(np.ones(4), 3)
    before = model.log_likelihoods(symbols, first).sum()
    for _ in range(5):
        model = HiddenMarkov.counted(model.expect(symbols, first), 3)
    assert model.log_likelihoods(symbols, first).sum() > before + 50


def test_scores_hold_smoothed_frequencies(docs, rows):
    tokens = [words(r[1], True) + [None] for r in rows]
    counts = Counter(t for r, own in zip(rows, tokens, strict=True) if r[0] is not None and r[0] % 2 == 0 for t in own)
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    known = sorted((len(own), round(sum(math.log10((counts[t] + 0.5) / total) for t in own), 5)) for own in tokens)
    found = scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))).collect()
    assert sorted((r.n_tokens, round(r.base_score, 5)) for r in found) == known
    assert all(r.score < 0 for r in found)


def test_language_and_quality_on_held_out_rows(spark):
    found = language.document_languages(spark, data_dir()).join(spark.read.parquet(f"{data_dir()}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    scored = compression.document_quality(spark, data_dir()).join(spark.read.parquet(f"{data_dir()}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = (scored[scored.quality == k].score.to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.8


def test_rare_language_is_learned(spark):
    texts = [(k, f"the house number {k}", "en") for k in range(3000)] + [(k, "żółć gęś jaźń", "pl") for k in range(3000, 3005)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, sample_rows=60)
    assert model.langs == ["en", "pl"]
    assert language.document_frequencies(docs.select("text"))[-1] == 3005


def test_counting_grams_takes_little_memory():
    texts = pa.record_batch([pa.array([prose(k, 400) for k in range(2000)])], ["text"])
    tracemalloc.start()
    (found,) = language.count_slots(iter([texts]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("many")[-1].as_py() == 2000
    assert peak < 8 * texts.nbytes


def test_dictionary_draws_on_all_blocks():
    late = [prose(k, 700).encode()[:4096] for k in range(80)]
    early = [block.replace(b"wort", b"satz") for block in late[:60]]
    dictionary = compression._dictionary(early + late[60:])
    assert b"satz" in dictionary and b"wort" in dictionary


def test_language_of_odd_texts(spark, docs):
    model = language.fit_language_model(docs)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert [tuple(r.g) for r in odd.select(language.guess_language(model, spark, F.col("text")).alias("g")).collect()] == [("und", 0.0)] * 3


def test_byte_cuts_equal_plain_search(docs, rows):
    known = []
    for r in rows:
        data = (r[1] or "").encode()
        gone = bytearray(len(data))
        earlier = [(o[1] or "").encode() for o in rows if o[0] is not None and (r[0] is None or o[0] < r[0])]
        for k in range(len(data) - 49):
            if any(data[k : k + 50] in e for e in earlier):
                gone[k : k + 50] = b"\1" * 50
        known.append((str(r[0]), sum(gone), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    found = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed, bytes(r.kept)) for r in found) == sorted(known)


def test_gram_keys_are_short_and_may_be_shared():
    texts = pa.record_batch([pa.array([1, 2]), pa.array([prose(8, 90), prose(9, 90)])], ["id", "text"])
    keys = np.concatenate([b.column("key").to_numpy() for b in repeated_bytes.leading_grams(iter([texts]))])
    assert len(keys) and not (keys & 0xFFFFFF).any()
    # Under one key, a stretch repeats only the one with the same bytes.
    parts = [b"a" * 25 + b"b" * 25, b"c" * 25 + b"d" * 25, b"a" * 25 + b"b" * 25]
    rows = pa.record_batch([pa.array([5, 5, 5]), pa.array([1, 2, 3]), pa.array([0, 0, 0]), pa.array(parts)], ["key", "id", "place", "part"])
    assert [b.column("id").to_pylist() for b in repeated_bytes.earlier_strings(iter([rows]))] == [[3]]


def test_passage_cuts_equal_plain_search(docs, rows):
    seen, known = {}, []
    place = lambda r, k: (r[0] is None, r[0] or 0, k)
    for r in rows:
        w = words(r[1])
        for k in range(len(w) - 19):
            seen[tuple(w[k : k + 20])] = min(place(r, k), seen.get(tuple(w[k : k + 20]), place(r, k)))
    for r in rows:
        w = words(r[1])
        gone = {i for k in range(len(w) - 19) if seen[tuple(w[k : k + 20])] < place(r, k) for i in range(k, k + 20)}
        known.append((str(r[0]), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.kept) for r in found) == sorted(known)


def test_mix_comes_near_its_targets(spark, docs):
    drawn = mixing.source_mixture(spark, data_dir("sf0.1")).join(spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet"), "doc_id")
    for r in drawn.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.col("taken") / F.col("size")).alias("most")).collect():
        assert abs(r.taken - r.target) < 0.1 * r.target and r.most <= 3
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0 and mixing.mix_sources(docs.limit(0)).count() == 0


def test_rule_counts_equal_plain_counts(docs, rows):
    known = []
    for r in rows:
        w, text = words(r[1]), r[1] or ""
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        many = Counter(grams)
        lines = [x for x in text.split("\n") if words(x)]
        known.append((len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len({i + j for i, g in enumerate(grams) if many[g] > 1 for j in range(3)})))
    found = quality_rules.judge_texts(docs).collect()
    assert sorted(tuple(r[c] for c in quality_rules.COUNTS) for r in found) == sorted(known)
    assert not any(r.kept and r.base_failed for r in found)


def test_index_finds_every_occurrence():
    sequence = np.random.default_rng(2).integers(0, 4, 500)
    patterns, lengths = np.array([[1, 2, 0], [3, 3, 1], [2, 0, 0], [9, 1, 1]]), np.array([2, 3, 1, 3])
    index = FMIndex(sequence)
    which, at = index.locate(*index.search(patterns, lengths))
    known = {(p, i) for p, n in enumerate(lengths) for i in range(500 - n + 1) if (sequence[i : i + n] == patterns[p, :n]).all()}
    assert set(zip(which.tolist(), at.tolist(), strict=True)) == known


def test_contaminated_documents_go(spark, docs):
    items = spark.createDataFrame([(1, prose(2, 60)), (2, None), (3, "one")], "item_id int, text string")
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert {0, 1, 2, 3, 4, 5, 10, 11, 12, None} == {r.doc_id for r in left.collect()}
    blocks = docs.select("doc_id", decontamination.found_passages(items, F.col("text"), block_items=1)["items"].alias("items")).collect()
    assert {r.doc_id: r["items"] for r in blocks}[8] == ["1"]


@pytest.mark.parametrize("many", [0, 1, 31, rans.BLOCK, 3 * rans.BLOCK + 5])
def test_pages_round_trip(many):
    ids = np.random.default_rng(many).zipf(1.3, many).clip(0, 49_000).astype(np.uint32)
    assert (rans.decode(rans.encode(ids)) == ids).all()


def test_damaged_page_is_noticed():
    page = bytearray(rans.encode(np.arange(rans.BLOCK, dtype=np.uint32) % 700))
    page[len(page) * 3 // 4] ^= 4
    with pytest.raises(ValueError):
        rans.decode(bytes(page))


def test_token_pages_equal_the_tokenizer(docs, rows):
    text = token_files.tokenizer_text()
    encoder = token_files.Encoder(text)
    odd = ["It's <|endoftext|> A.b 's", "Ünï CODE—x. don't", "é ½ 漢字 x1y2", ""]
    ids, many = encoder.encode(pa.array(odd))
    plain = [e.ids + [2] for e in encoder.tokenizer.encode_batch(odd, add_special_tokens=False)]
    assert ids.tolist() == sum(plain, []) and many.tolist() == [len(p) for p in plain]
    found = token_files.tokenize_documents(docs, text).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted([r[0] for r in rows if r[0] is not None]) + [None]
    check = {zlib.crc32(np.array(encoder.tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for r in rows}
    assert {r.ids_crc32 for r in found} == check



@pytest.mark.parametrize("percent", [80, 85])
def test_family_around_the_limit_equals_all_pairs(spark, percent):
    """Made-up copies of one text, each with a few words changed, so that many pairs lie close to the limit."""
    draw = np.random.default_rng(3)
    texts = []
    for k in range(300):
        words = [f"w{i}" for i in range(150)]
        for place in draw.choice(150, draw.integers(1, 5), replace=False):
            words[place] = f"x{k}y{place}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    root = list(range(len(sets)))

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent).collect()}
    assert got == {k: find(k) for k in range(len(sets))}
    assert 1 < len(set(got.values())) < len(sets)


def test_pairs_just_below_the_limit_are_not_written_out(spark, monkeypatch):
    """Made-up copies of one text with four changed words each: nearly all pairs have 83 percent in common."""
    draw = np.random.default_rng(4)
    texts = []
    for k in range(200):
        words = [f"w{i}" for i in range(450)]
        for place in draw.choice(450, 4, replace=False):
            words[place] = f"x{k}y{place}"
        texts.append((k, " ".join(words)))
    written, similar = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *rest: written.append(pairs.count()) or similar(pairs, *rest))
    near_duplicates.group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 85)
    assert written[-1] < 5 * len(texts)
