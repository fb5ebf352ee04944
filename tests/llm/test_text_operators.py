"""The text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from matframe.llm import (bpe, contamination, exact, language, line_chunks, near_copies,
                          quality, substrings, texts, token_counts)

SCHEMA = "doc_id bigint, text string, lang string, place int, key string"
random.seed(5)
WORDS = ["tree", "house", "river", "stone", "cloud", "Über", "naïve", "seven", "x", "field", "moss"]


def sentence(count: int) -> str:
    return " ".join(random.choices(WORDS, k=count))


PASSAGE = sentence(60)
#: Made-up texts: nulls, blanks, copies, a shared passage, odd characters, one long text.
TEXTS = [None, "", "  \n", "word", "WORD", sentence(50), PASSAGE, f"{sentence(20)} {PASSAGE} end",
         PASSAGE, f"{PASSAGE} more", "12 ½ ΑΣ <|endoftext|> don't 😀", "a" * 5000, sentence(9000),
         f"{sentence(5)}\n{sentence(9)}\n{PASSAGE}\n{sentence(7)}"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_encoding_equals_the_tokenizer_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = tokenizers.Tokenizer.from_file(path)
    found = by_id(bpe.encode_documents(docs, path))
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids
        assert found[i].decoded == own.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


def test_encoding_of_every_ascii_character():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, table = tokenizers.Tokenizer.from_file(path), bpe.load_vocabulary(path)
    odd = [text for c in map(chr, range(128)) for text in (c, f"ab{c}cd", f"{c}{c}x 1{c}", f"é{c}ß")]
    for text, ids in zip(odd, bpe.encode_texts(odd, table)):
        assert ids == own.encode(text, add_special_tokens=False).ids, repr(text)


def test_exact_duplicates(docs, empty):
    found = by_id(exact.exact_duplicates(docs, capacity=2))
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(i)
    for body, ids in groups.items():
        digest = hashlib.sha256(body.encode()).hexdigest()
        for i in ids:
            assert found[i][1:] == (max(ids), len(ids), i == max(ids), digest)
    assert exact.exact_duplicates(empty).count() == 0


def test_directory_doubles_where_it_is_full():
    places = exact.split_buckets({0: 5, 1: 5, 40000: 1}, capacity=5)
    buckets = dict(places)
    assert len(places) == 1 << exact.DEPTH
    assert buckets[0] != buckets[1] and buckets[40000] == buckets[65535]


def test_suffix_array():
    for size in [*range(1, 20), 200]:
        for kinds in (1, 2, 5):
            s = np.random.default_rng(size).integers(1, kinds + 1, size)
            assert substrings.suffix_array(s).tolist() == sorted(range(size), key=lambda i: s[i:].tolist())


def check_shared_strings(found, texts):
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(strings) if s in seen for k in range(j, j + 50)}
        seen |= set(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert found[i][1:] == (len(data), len(gone), spans, kept), i


def test_shared_strings(docs, empty):
    check_shared_strings(by_id(substrings.remove_shared_strings(docs)), TEXTS)
    assert substrings.remove_shared_strings(empty).count() == 0


def test_shared_strings_around_a_common_passage(spark, docs):
    texts = [f"{sentence(9)} {i % 7} {PASSAGE[:90]} {i % 5} {sentence(9)}" for i in range(60)]
    rows = spark.createDataFrame([(i, t, "en", 1, "k") for i, t in enumerate(texts)], SCHEMA)
    for crowd in (0, 20):
        check_shared_strings(by_id(substrings.remove_shared_strings(rows, crowd=crowd)), texts)
    check_shared_strings(by_id(substrings.remove_shared_strings(docs, crowd=0)), TEXTS)


def test_segments_of_a_crowded_hash_go_to_many_owners():
    texts = [f"{i:040d}{PASSAGE[:16]}{i:040d}".encode() for i in range(500)]
    sizes, docs = np.array([len(t) for t in texts]), np.arange(500)
    rows = substrings.strings_of(b"".join(texts), sizes, docs.astype(np.uint64), docs, 50)
    loads = [part.stop - part.start for _, part in substrings.by_owner(rows[:, 0], 10)]
    assert sum(loads) == (sizes - 49).sum() and max(loads) < 0.2 * sum(loads)


def test_repeated_line_chunks(spark, empty):
    lines = [f"line {i} {sentence(4)}" for i in range(40)]
    texts = ["\n".join(lines), "own start\n" + "\n".join(lines), "one\ntwo\nthree", None, ""]
    docs = spark.createDataFrame([(i, t, "en", 1, "k") for i, t in enumerate(texts)], SCHEMA)
    kept = by_id(line_chunks.remove_repeated_chunks(docs))
    assert kept[0].text == texts[0] and kept[2].text == texts[2] and kept[3].text is None
    assert "own start" in kept[1].text and len(kept[1].text) < len(texts[1]) / 3
    assert kept[1].text == "own start"
    assert line_chunks.remove_repeated_chunks(empty).count() == 0


def test_repeated_passages_go_whole_wherever_they_stand(spark):
    passages = [[sentence(60)], [sentence(30), sentence(30)], [sentence(20) for _ in range(3)]]
    source = [line for p in passages for line in [f"gap {sentence(8)}", *p]]
    texts, own = ["\n".join(source)], [source]
    for i in range(30):
        around = [[f"{i} {k} {sentence(9)}" for k in range(random.randint(1, 3))] for _ in "ab"]
        texts.append("\n".join([*around[0], *passages[i % 3], *around[1]]))
        own.append(around[0] + around[1])
    docs = spark.createDataFrame([(i, t, "en", 1, "k") for i, t in enumerate(texts)], SCHEMA)
    kept = by_id(line_chunks.remove_repeated_chunks(docs))
    assert [kept[i].text.split("\n") for i in range(len(texts))] == own


def test_what_is_cut_still_stands_elsewhere(spark):
    lines = ["alpha one", "beta two", "gamma three", "delta four", "eps five"]
    texts = ["b c", "a b c", "a b", "d d d d"] + [" ".join(random.choices("abcde", k=random.randint(1, 7))) for _ in range(60)]
    texts = [[lines["abcde".index(c)] for c in t.split()] for t in texts]
    docs = spark.createDataFrame([(i, "\n".join(t), "en", 1, "k") for i, t in enumerate(texts)], SCHEMA)
    gone = {r.doc_id: r.places for r in line_chunks.repeated_chunks(docs).collect()}
    left = by_id(line_chunks.remove_repeated_chunks(docs))
    kept = {tuple(t[j:j + 2]) for i, t in enumerate(texts) for j in range(len(t) - 1)
            if not {j, j + 1} & set(gone.get(i, []))}
    assert gone[2] == [0, 1] and 2 not in left
    for i, own in enumerate(texts):
        assert all(tuple(own[j:j + 2]) in kept for j in range(len(own) - 1))
        if i in left:
            assert left[i].text.split("\n") == [line for j, line in enumerate(own) if j not in gone.get(i, [])]


def test_stages_keep_columns_with_any_name(spark, docs):
    more = ["score", "lang_pred", "_id", "id", "_places", "places", "_hit", "hit", "row", "n_chars", "a `b`, c"]
    wide = docs
    for name in more:
        wide = wide.withColumn(name, F.length("text"))
    items = spark.createDataFrame([(1, " ".join(PASSAGE.split()[5:30]))], "item_id int, text string")
    for stage in (lambda d: keep_known_languages(spark, d, ""), line_chunks.remove_repeated_chunks,
                  near_copies.drop_near_copies, lambda d: contamination.remove_contamination(d, items)):
        found, plain = stage(wide), by_id(stage(docs))
        assert found.schema == wide.schema or found.columns == wide.columns
        for r in found.collect():
            assert r.text == plain[r.doc_id].text and r["a `b`, c"] == len(TEXTS[r.doc_id] or "") or r.text is None
            assert r.text is None or r.n_chars == len(r.text)


def test_near_copies(spark, empty):
    base = [f"w{i}" for i in range(200)]
    changed = [[*base[:k], "new", *base[k + 1:]] for k in (10, 60, 110, 160)]
    texts = [" ".join(t) for t in (base, *changed, base, base[:90])] + [None, "", sentence(80)]
    docs = spark.createDataFrame([(i, t, "en", 1, "k") for i, t in enumerate(texts)], SCHEMA)
    sets = [set(near_copies.shingles(t or "", 5).tolist()) for t in texts]
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    for block in (1000, 2):
        found = by_id(near_copies.near_copies(docs, block=block))
        for i, own in enumerate(sets):
            assert found[i].n_links == sum(alike(own, other) for other in sets) - 1, i
        assert [found[i].class_id for i in range(10)] == [0] * 6 + [6, 7, 7, 9]
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == {0, 6, 7, 9}
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_on_crowded_paths(spark):
    passage = [f"p{i}" for i in range(300)]
    texts = [[*passage[:i], f"changed {i}", *passage[i + 1:]] for i in range(0, 300, 10)]
    texts += [passage + [f"own {i} {k}" for k in range(60 + i)] for i in range(30)]
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame([(i, t, "en", 1, "k") for i, t in enumerate(texts)], SCHEMA)
    sets = [set(near_copies.shingles(t, 5).tolist()) for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    for levels in (0, 3):
        found = by_id(near_copies.near_copies(docs, bucket=8, levels=levels))
        assert [found[i].n_links for i in range(60)] == links
    assert min(links) == 0 and max(links) >= 29


def test_groups_link_each_member_once():
    near = lambda some, others: (abs(some[:, None] - others) <= 1).any(0)
    assert near_copies.linked_groups(near, 5).tolist() == [0] * 5
    assert near_copies.linked_groups(near, 5, chain=False).tolist() == [0, 0, 2, 2, 4]


def test_contamination(spark, docs, empty):
    items = [(1, " ".join(PASSAGE.split()[5:30])), (2, "river stone x"), (3, None), (4, "12"), (5, "")]
    items = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for row in items.collect():
        words = contamination.words_of(row.text or "")
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(row.item_id))
    found = by_id(contamination.find_contamination(docs, items))
    for i, text in enumerate(TEXTS):
        words, hit, names = contamination.words_of(text or ""), set(), set()
        for window, own in windows.items():
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j:j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    names |= own
        assert found[i][1:] == (len(words), len(hit), sorted(names)), i
    kept = contamination.remove_contamination(docs, items)
    assert kept.columns == docs.columns
    assert contamination.find_contamination(docs, items.limit(0)).filter("n_hit > 0").isEmpty()
    assert contamination.find_contamination(empty, items).count() == 0


def test_token_counts_find_the_best_segmentation():
    pieces = {p: -i - 1.0 for i, p in enumerate(["a", "b", "ab", "ba", "aba", "c"])}

    def best(word):
        if not word:
            return 0.0, 0
        return max((best(word[:-n])[0] + pieces[word[-n:]], best(word[:-n])[1] + 1)
                   for n in range(1, len(word) + 1) if word[-n:] in pieces)

    words = ["abab", "abba", "c", "cab", "ababa", "a"]
    found = token_counts.count_words(words, pieces)
    assert all(found[w][1] == best(w)[0] for w in words)
    assert token_counts.count_words(["é"], pieces)["é"][0] == 2


def test_texts_with_letters_stay_without_labels(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    for rows in (docs, unlabelled):
        kept = by_id(keep_known_languages(spark, rows, ""))
        assert set(kept) == {i for i, text in enumerate(TEXTS) if (text or "").strip()}


def test_labelled_sample_has_no_copies(spark):
    rows = [(i, f"text {i % 40}", "ab"[i % 2], 1, "k") for i in range(400)]
    found = texts.labelled_sample(spark.createDataFrame(rows, SCHEMA), "lang", 15).collect()
    assert len(found) == len(set(found)) == 30


def test_languages_and_quality(spark, docs, empty):
    kinds = {"aa": ["kala", "mako", "tulo"], "bb": ["schern", "wicht", "drang"]}
    rows = [(i, " ".join(random.choices(kinds[k], k=30)), k, 1, "k") for i, k in enumerate(["aa", "bb"] * 40)]
    labelled = spark.createDataFrame([*rows, (99, "x", None, 1, "k")], SCHEMA)
    found = by_id(language.identify_languages(labelled, labelled.filter("doc_id < 40")))
    assert all(found[r[0]].lang_pred == r[2] for r in rows)
    odd = by_id(language.identify_languages(docs, labelled))
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3
    digits = labelled.limit(1).withColumn("text", F.lit("½ 12 ² ٣"))
    assert language.identify_languages(digits, labelled).first().lang_pred == "und"
    assert language.identify_languages(empty, empty).count() == 0

    labels = labelled.selectExpr("doc_id", "int(lang = 'aa') as quality")
    scores = by_id(quality.score_quality(labelled, labels, F.col("doc_id") < 60))
    assert all((scores[i].score >= 0.5) == (i % 2 == 0) for i in range(60, 80))
    assert {r.score for r in quality.score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
