"""Hash tree, source audit and shared lines against plain restatements, odd rows included."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from audience_engine.llm import divergence, line_dedup, merkle, queries
from audience_engine.llm.common import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(n=260):
    """Invented documents: shared and repeated lines, letters beyond ASCII, nulls in every column."""
    rng = random.Random(23)
    words = ["Alpha", "beta", "GAMMA", "дом", "straße", "naïve", "x1y", "don't"] + [f"w{chr(97 + k)}q" for k in range(20)]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(60)]
    rows = []
    for k in range(n):
        text = "\n".join(rng.choices(["", " \t", "short", " ", *lines], k=rng.randint(1, 12)))
        rows.append((3 * k, rng.choice([text, text, "  " + text.upper() + "\r"]), rng.choice(["en", "en", "en", "de", "é"]),
                     f"s{min(rng.randint(0, 9), 4)}", len(text)))
    rows += [(9001, None, "en", "s1", None), (9002, "", None, "s1", 0), (9003, "one", None, None, 3), (9004, "a\nb\n", "xx", None, 4)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    prepare(spark)
    spark.createDataFrame(corpus(), SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return str(path)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, more=0):
    number, text, lang, source, n_chars = row
    fields = (number, source, lang, None if n_chars is None else n_chars + more, text)
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """The levels of a hash tree, and the siblings of each leaf as (level's index, sibling's index)."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[k:k + 2])) for k in range(0, len(below), 2)])
    return levels


def path(levels, at):
    for nodes in levels[:-1]:
        other = at ^ 1
        yield (nodes[other] if other < len(nodes) else None), at % 2
        at //= 2


def fold(node, steps):
    for other, odd in steps:
        node = sha(node if other is None else other + node if odd else node + other)
    return node


def test_every_proof_equals_a_hash_tree_built_in_plain_python(spark, folder):
    groups = defaultdict(list)
    for row in corpus():
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf_of(r) for r in sorted(groups[lang])]) for lang in order}
    top = climb([trees[lang][-1][0] for lang in order])
    got = {r.doc_id: r for r in queries.prove_documents(spark, folder).collect()}
    assert len(got) == len(corpus())
    for g, lang in enumerate(order):
        for at, row in enumerate(sorted(groups[lang])):
            steps = [*path(trees[lang], at), *path(top, g)]
            r = got[row[0]]
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = fold(leaf_of(row, int(changed)), steps)
            assert (r.leaf, r.subroot, r.root) == (leaf_of(row), trees[lang][-1][0], top[-1][0])
            assert r.proof_sha256 == sha("".join(s for s, _ in steps if s)) and r.folded_root == folded
            assert r.verified == (folded == top[-1][0]) == (not changed or row[4] is None)


def test_trees_higher_than_one_block(spark):
    """3,000 leaves need a second round of blocks and four doublings."""
    rows = spark.range(3000).selectExpr("id", "'g' as part", "sha2(cast(id as string), 256) as leaf")
    got = merkle.manifest(rows, "part", "id")
    levels = climb([sha(str(k)) for k in range(3000)])
    for r in got.collect():
        steps = list(path(levels, r.id))
        assert r.subroot == r.root == levels[-1][0] and len(r.sides) == 12
        assert r.siblings.hex() == "".join(s for s, _ in steps if s)


def test_tree_of_repeated_rows_missing_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", sha("x")), (1, "a", sha("x")), (None, "a", sha("y")), (2, None, sha("z"))],
                                 "id long, part string, leaf string")
    got = merkle.manifest(rows, "part", "id").collect()
    tree = climb([sha("y"), sha("x"), sha("x")])
    assert {r.root for r in got} == {climb([sha("z"), tree[-1][0]])[-1][0]} and len(got) == 4
    assert merkle.manifest(rows.limit(0), "part", "id").count() == 0


def expected_audit(rows, min_documents, top):
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        occurrences[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        groups = {s: c for (of, s), c in occurrences.items() if of == lang}

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        whole = share(sum(groups.values(), Counter()))
        of_group = {s: share(c) for s, c in groups.items()}
        for s, p in of_group.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in of_group.items() if other != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)}
    return out


def test_source_audit_equals_a_plain_count(spark, folder):
    assert {tuple(r) for r in queries.audit_sources(spark, folder).collect()} == expected_audit(corpus(), 30, 50)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    few = divergence.source_divergence(docs, min_documents=3, top_terms=4)
    assert {tuple(r) for r in few.collect()} == expected_audit(corpus(), 3, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_one_hot_products_price_more_sources_than_a_block_holds():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 6, (50, 75))
    totals = [int(t) + 10**13 for t in counts.sum(axis=0)]        # shares need more than 64 bits on the way
    share = np.stack([divergence.shares(counts[:, g], totals[g], 50) for g in range(75)], axis=1)
    plain = np.abs(share[:, :, None] - share[:, None, :]).sum(axis=0)
    assert (divergence.pair_prices(counts, totals, 50) == plain).all()


def test_terms_of_a_text_longer_than_a_slice(monkeypatch):
    text = "Ab cd3é-Æx " * 50
    whole = [t for part in divergence.terms_of(text.encode()) for t in part]
    monkeypatch.setattr(divergence, "SLICE", 7)
    assert [t for part in divergence.terms_of(text.encode()) for t in part] == whole == ["ab".encode(), b"cd", "é".encode(),
                                                                                        "Æx".encode()] * 50


def expected_lines(rows, min_documents=2, min_chars=10):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(row[0])
    out = {}
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
                or row[0] == min(holders[key(line)])]
        out[row[0]] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_shared_lines_stay_in_the_first_document_only(spark, folder):
    want = expected_lines(corpus())
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.drop_shared_lines(spark, folder).collect()}
    assert got == {k: (n, dropped, sha(text)) for k, (n, dropped, text) in want.items()}
    assert sum(n for _, n, _ in want.values()) > 500
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    few = line_dedup.without_shared_lines(docs, min_documents=20, min_chars=4)
    assert {r.doc_id: tuple(r.lines)[1:] + (r.lines.kept_text,) for r in few.collect()} == expected_lines(corpus(), 20, 4)


def test_shared_lines_of_repeated_ids_and_clashing_columns(spark):
    rows = [(None, "a common line\nown", 1), (None, "something else here", 2), (5, "A COMMON LINE \nown", 3),
            (5, "own\nx\na common line", 4), (5, "own\nx\na common line", 4), (6, "once and\nonce and again\nonce and again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position int").selectExpr("*", "7 as lines", "'k' as `first.of`")
    kept = line_dedup.without_shared_lines(docs)
    assert kept.columns == ["doc_id", "text", "position", "first.of", "lines"]
    assert sorted((r.position, r.lines.kept_text) for r in kept.collect()) == [
        (1, rows[0][1]), (2, rows[1][1]), (3, "own"), (4, "own\nx"), (4, "own\nx"), (5, rows[5][1])]
    assert line_dedup.without_shared_lines(docs.limit(0)).count() == 0
