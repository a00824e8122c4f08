"""Text operators against plain restatements on small invented rows, odd ones included."""

import collections
import hashlib
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from audience_engine.llm import bpe, language_id, mixing, quality_rules, simhash, suffix_dedup, toxicity
from audience_engine.llm.common import prepare, sample_of_each

SYLLABLES = ["ka", "lo", "mi", "ru", "tes", "von", "dar", "eli", "so", "pun"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def texts():
    """Invented texts: random ones, copies, shared passages, repetition, odd and empty ones."""
    rng = random.Random(11)
    base = [sentence(rng, rng.randint(1, 160)) for _ in range(24)]
    passage = sentence(rng, 40)
    near = base[3].split(" ")
    near[len(near) // 2] = "changed"
    return [*base, base[0], " ".join(near), base[5] + " " + passage + " end", passage, "x " + passage, None, "", " \t\n",
            "ab " * 300, "é" * 130 + "\n" + "é" * 130, "line one\nline one\n\n% $ |\nline two", "Σ 日本 ½ don't <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    # An extra column with a name that the operators use inside.
    return spark.createDataFrame([(n, t, f"s{n % 4}" if n % 9 else None, n) for n, t in enumerate(texts())],
                                 "doc_id long, text string, source string, words long").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark, docs, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    rows = docs.select("text", bpe.token_ids(spark, F.col("text"), vocabulary).alias("ids"),
                       bpe.round_trip_digest(spark, F.col("text"), vocabulary).alias("d"))
    for text, ids, d, back in rows.withColumn("back", bpe.decoded_text(spark, F.col("ids"), vocabulary)).collect():
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert ids == expected and d.n_tokens == len(expected)
        assert back == reference.decode(expected, skip_special_tokens=False)
        assert d.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_long_words_merge_like_short_ones(vocabulary):
    coder = bpe.BytePairCoder(open(vocabulary, encoding="utf-8").read(), remembered=50)
    reference = Tokenizer.from_file(vocabulary)
    for word in ("abc" * 40, "z" * 500, "the" * 11, "a"):
        (_, ids, _), = coder.codes([word])
        assert [int(i) for i in ids.split()] == reference.encode(word, add_special_tokens=False).ids


def test_repeated_text_is_cut_where_it_stands_again(docs):
    seen, expected = set(), {}
    for n, text in enumerate(texts()):
        code = (text or "").encode()
        covered = bytearray(len(code))
        for k in range(len(code) - 99):
            if code[k:k + 100] in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(code[k:k + 100])
        kept = bytes(b for b, c in zip(code, covered) if not c)
        expected[n] = (len(code), sum(covered), len(re.findall(b"\1+", bytes(covered))), hashlib.sha256(kept).hexdigest())
    cut = suffix_dedup.without_repeats(docs)
    assert cut.columns == [*docs.columns, "cut"]
    got = {r.doc_id: (r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, r.cut.kept_sha256) for r in cut.collect()}
    assert got == expected
    assert sum(x[1] > 0 for x in expected.values()) >= 5


def test_repeated_rows_do_not_remove_each_other(docs):
    twice = docs.filter("doc_id < 3").unionAll(docs.filter("doc_id < 3"))
    assert {r.cut.n_removed for r in suffix_dedup.without_repeats(twice).collect()} == {0}
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0


def test_texts_under_one_id_are_cut_each_for_itself(spark):
    rng = random.Random(5)
    passage, texts = sentence(rng, 40), [sentence(rng, 60) for _ in range(5)]
    rows = [(1, texts[0] + "." + passage), (2, texts[1] + "!" + passage), (2, texts[2]), (None, texts[3]), (None, texts[4])]
    found = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["text"], r["cut"]["kept_text"]) for r in found} == {
        (i, t, t.removesuffix(passage) if t.startswith(texts[1]) else t) for i, t in rows}


def test_near_copies_are_the_components_of_near_fingerprints(docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts()]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.doc_id: (r.fp & (1 << 64) - 1, r.component_id) for r in simhash.near_copy_groups(docs).collect()}
    assert got == {n: (p, group[n]) for n, p in enumerate(prints)}
    assert simhash.near_copy_groups(docs.limit(0)).count() == 0


def test_trees_find_all_numbers_in_reach():
    rng = random.Random(2)
    numbers = {rng.getrandbits(8) for _ in range(90)}
    tree = simhash.BKTree()
    for x in numbers:
        tree.add(x)
    for q in range(0, 256, 7):
        assert set(tree.within(q, 2)) == {x for x in numbers if (x ^ q).bit_count() <= 2}


def test_large_shards_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 4)
    chain = [(1 << k) - 1 for k in range(0, 24, 2)]   # each two bits from the next
    links = simhash.near_links(spark.createDataFrame([(x,) for x in chain], "fp long"), 3)
    from audience_engine.llm.components import smallest_reachable
    assert {r.component for r in smallest_reachable(links).collect()} == {0}


def test_text_counts(docs):
    for r in quality_rules.text_counts(docs).collect():
        text = texts()[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_a_very_long_text_of_different_words_repeats_nothing(spark):
    text = "array_join(sequence(1, 8000000), ' ')"
    docs = spark.range(2).selectExpr("id AS doc_id", f"{text} || if(id = 1, ' 5 6 7 8', '') AS text")
    assert {r.doc_id: r.n_repeat_words for r in quality_rules.text_counts(docs).collect()} == {0: 0, 1: 8}


def test_learned_rules_separate_what_the_labels_separate(spark):
    rng = random.Random(4)
    rows = [(n, sentence(rng, 80) if n % 4 else " ".join(w + "%$" for w in sentence(rng, 80).split()), int(n % 4 > 0))
            for n in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judge(table, table.select("doc_id", "quality")).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged)
    unlabelled = quality_rules.judge(table, table.select("doc_id", "quality").limit(0))
    assert unlabelled.filter("kept").count() == 240


def test_mix_reaches_its_targets(docs):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.take_words(sizes).collect()
    total, by_source = sum(r["size"] for r in rows), collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert r.taken <= 3 * r["size"]
    # Water is poured by weight; full sources drop out until none is above its brim.
    order = sorted(by_source, key=lambda s: (s is None, s))
    weight, room = {s: k % 3 + 1 for k, s in enumerate(order)}, {s: 3 * by_source[s][0].source_size for s in order}
    target, left, open_ = {}, total, set(order)
    while full := {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > room[s]}:
        target |= {s: room[s] for s in full}
        left -= sum(room[s] for s in full)
        open_ -= full
    target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    for s, own in by_source.items():
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= 1
    assert sorted(mixing.take_words(sizes.repartition(5)).collect(), key=str) == sorted(rows, key=str)


def test_mixed_documents_hold_the_words_taken(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    assert words == {r.doc_id: r.taken for r in mixing.take_words(sizes).collect() if r.taken}


def test_toxic_words_are_found_under_disguise():
    # Invented insults stand for a learned lexicon.
    lexicon = toxicity.Lexicon({"gromble ": 5.0, "snarfo": 4.0}, frozenset({"gromble pie"}), slope=4.0, offset=-4.0)
    plain = "some harmless words here "
    for text in ("you gromble", "GR0MBLE!", "grоmble", "snarfolings"):
        assert lexicon.score(plain + text) > 0.5
    for text in ("a gromble pie", "a gromble\npie", "a gromble,  pie", "grombles", "presnarfo", "", None):
        assert lexicon.score(plain + text if text else text) < 0.5


def test_lexicon_is_learned_from_labels(spark):
    rng = random.Random(8)
    # Made up for the test: one invented word marks the toxic texts.
    rows = [(n, sentence(rng, 60) + (" zorgnak" if n % 5 == 0 else ""), int(n % 5 == 0)) for n in range(300)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert all((lexicon.score(text) >= 0.5) == bool(toxic) for _, text, toxic in rows)
    assert toxicity.learn_lexicon(spark.createDataFrame([], "doc_id long, text string, toxic int")).score("x") < 0.5


def test_languages_are_told_apart_and_texts_without_letters_rejected(spark):
    rng = random.Random(9)
    alphabets = {"aa": ["tha", "ing", "ou", "er"], "bb": ["sch", "ung", "ei", "ö"], "cc": ["ção", "lh", "em", "os"]}
    rows = [(n, " ".join("".join(rng.choices(alphabets[k], k=3)) for _ in range(40)), k)
            for n, k in enumerate([*alphabets] * 40)]
    table = spark.createDataFrame([*rows, (999, "12 !", "aa"), (1000, None, "aa")], "doc_id long, text string, lang string")
    centroids = language_id.learn_centroids(table.filter("doc_id % 4 != 2"))
    found = table.select("doc_id", "lang", language_id.language(F.col("text"), centroids).alias("x")).collect()
    assert all(r.x.lang_pred == r.lang and not r.x.rejected and 0 < r.x.score <= 1 for r in found if r.doc_id < 999)
    assert all((r.x.lang_pred, r.x.score, r.x.rejected) == ("und", 0.0, True) for r in found if r.doc_id >= 999)


def test_gibberish_and_unlearned_languages_are_rejected_but_short_texts_stay(spark):
    rng = random.Random(10)
    # Invented languages, made up for the test; each has some very short texts.
    parts = {"aa": ["tha", "ing", "ou", "er", "wi"], "bb": ["sch", "ung", "ei", "ö", "ck"], "zz": ["yky", "ää", "llo", "uu", "npa"]}
    write = lambda k, n: " ".join("".join(rng.choices(parts[k], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(n, write(k, 1 if n % 20 < 2 else rng.randint(30, 300)), k) for n, k in enumerate(["aa", "bb"] * 300)]
    centroids = language_id.learn_centroids(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=3000))
    assert all(centroids.nearest(text)[2] for text in (letters, write("zz", 400)))
    clean = [write(k, n) for k in ("aa", "bb") for n in (1, 2, 5, 20, 100, 1000) for _ in range(20)]
    assert sum(centroids.nearest(text)[2] for text in clean) <= 0.02 * len(clean)


def test_rare_languages_are_learned_from_large_tables(spark):
    words = F.when(F.col("id") % 2000 == 7, "ykyää lloun paää").otherwise("thaing ouer withe")
    table = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words, words).alias("text"),
                                       F.when(F.col("id") % 2000 == 7, "zz").otherwise("aa").alias("lang"))
    sample = {r["lang"]: r["count"] for r in sample_of_each(table, "lang", "doc_id", 400).groupBy("lang").count().collect()}
    assert sample["zz"] == 20 and 300 < sample["aa"] < 460
    centroids = language_id.learn_centroids(table, most_documents=400)
    assert centroids.nearest("ykyää lloun paää")[0] == "zz"
    assert set(centroids.languages) == {"aa", "zz"}


def test_high_code_points_count_as_letters_only_if_they_are():
    assert language_id.ngram_counts("😀🎉 😀") is None
    assert language_id.ngram_counts("𐐀𐐁 😀") is not None
    assert (language_id.ngram_counts("ab 😀 cd") == language_id.ngram_counts("ab cd")).all()
