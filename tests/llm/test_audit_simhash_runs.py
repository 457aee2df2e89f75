"""Filter audit, SimHash groups and periodic runs against plain-Python versions, on rows made up for the test."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from turnstile.llm import filter_audit, jobs, periodic_runs, simhash_trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXTRA = ", fingerprint string, part int, failed string, runs int, row string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: null, empty, long, repeated, nearly alike, and with symbols; ids missing or repeated."""
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(150, 400))) for _ in range(40)]
    texts += [t + " " + rnd.choice(words) for t in texts[:25] for _ in range(3)]
    texts += ["".join(c.upper() if rnd.random() < 0.1 else c for c in t) for t in texts[:8]]
    texts += [t + " & more #" for t in texts[10:20]] + texts[:12] + [" ".join(words[:7] * 60), "w " * 20_000]
    texts += [None, "", " \n\t ", "one", "two words", "É  x　y\r\n\x1cz", "É  x　y\r\n\x1cz", None]
    out = [(i, t, ["a", "b", None, ""][i % 4]) for i, t in enumerate(texts)]
    return [*out, (None, "one", "a"), (None, texts[3], "b"), out[5], out[-4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "x", 2, "x") for r in rows],
                                 "doc_id bigint, text string, source string" + EXTRA).repartition(5).cache()


@pytest.fixture(scope="module")
def labels(spark):
    marks = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)] + [(3, None, 1), (None, 1, 1)]
    return spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")


def fails(rows):
    """Letters of the filters that each row fails."""
    for doc_id, text, _ in rows:
        text, out = text or "", ""
        words = WORD.findall(text)
        out += "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        out += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        yield out + "E" * any((t or "") == text and (i is None or i < doc_id)
                              for i, t, _ in rows if doc_id is not None and i != doc_id)


def test_every_order_of_the_filters(spark, docs, rows, labels):
    marks = {}
    for r in labels.collect():
        good, toxic = marks.get(r["doc_id"], (0, 0))
        marks[r["doc_id"]] = max(good, int(r["quality"] == 1)), max(toxic, int(r["toxic"] == 1))
    failures = filter_audit.text_failures(F.col("text"))
    failed = filter_audit.failed_sets(docs, labels, "source", failures)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:]
           for r in filter_audit.audit_orders(failed, [*failures, "E"]).collect()}
    judged = [(s or "", f, *(marks.get(i, (0, 0)) if i is not None else (0, 0)))
              for (i, _, s), f in zip(rows, fails(rows), strict=True)]
    assert {f for _, f, *_ in judged} >= {"", "A", "E", "D", "C"}
    want, removed_by = {}, {}
    for part in {p for p, *_ in judged}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [r[1:] for r in judged if r[0] == part]
            everything = left
            for step, letter in enumerate(order, 1):
                out = [r for r in left if letter in r[0]]
                left = [r for r in left if letter not in r[0]]
                failing = [r for r in everything if letter in r[0]]
                want[part, order, step] = [len(left), len(out), len(failing) - len(out),
                                           sum(r[0] == letter for r in failing), sum(r[1] for r in out),
                                           sum(r[2] for r in out)]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(out)
    assert got == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit_orders(
        filter_audit.failed_sets(docs.limit(0), labels, "source", failures), [*failures, "E"]).count() == 0


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest place of the values that each one reaches over steps of at most four bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(range(len(values)), 2):
            if label[i] != label[j] and (values[i] ^ values[j]).bit_count() <= 4:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def test_simhash_groups(docs, rows, monkeypatch):
    monkeypatch.setattr(simhash_trees, "TREE_SIZE", 8)  # so that shards are dealt over several trees
    got = sorted(map(tuple, simhash_trees.near_duplicate_groups(docs).collect()), key=repr)
    values = [plain_fingerprint(t) for _, t, _ in rows]
    groups, least = plain_groups(values), {}
    for (i, _, _), g in zip(rows, groups, strict=True):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    assert got == sorted(((i, f"{v:016x}", least[g]) for (i, _, _), v, g in zip(rows, values, groups, strict=True)), key=repr)
    assert len(set(groups)) < len(set(values))
    assert simhash_trees.near_duplicate_groups(docs.limit(0)).count() == 0


def test_trees_find_every_neighbour():
    rnd = random.Random(5)
    values = [rnd.getrandbits(64) for _ in range(60)]
    values = list({v ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for v in values * 12})
    for blocks in (5, 6, 7, 8):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        for a, b in itertools.combinations(values[:150], 2):
            if (a ^ b).bit_count() <= 4:
                same = sum(((a ^ b) >> lo) & ((1 << hi - lo) - 1) == 0 for lo, hi in itertools.pairwise(edges))
                assert same >= blocks - 4
    tree = np.array([i % 3 for i in range(len(values))])
    who, node = simhash_trees.Trees(np.array(values, np.uint64), tree).search(np.array(values, np.uint64), tree, 4)
    assert sorted(zip(who.tolist(), node.tolist(), strict=True)) == sorted(
        (i, j) for i, a in enumerate(values) for j, b in enumerate(values)
        if i % 3 == j % 3 and (a ^ b).bit_count() <= 4)


def plain_runs(words):
    n, found = len(words), {}
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def looping_texts():
    rnd = random.Random(3)
    for _ in range(300):
        words = [rnd.choice("abcdefghij"[:rnd.randint(1, 10)]) for _ in range(rnd.randint(0, 60))]
        for _ in range(rnd.randint(0, 3)):
            piece = [rnd.choice("abcxyz") for _ in range(rnd.randint(1, 50))]
            words += piece * rnd.randint(1, 7) + piece[:rnd.randint(0, len(piece))]
            words += [rnd.choice("abcdefghij") for _ in range(rnd.randint(0, 9))]
        yield words


def test_runs_of_word_lists():
    several = 0
    for words in looping_texts():
        runs, collapsed = periodic_runs.collapse([w.encode() for w in words])
        assert runs == plain_runs(words)
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)
        several += len(runs) > 1
    assert several > 50


def test_runs_of_documents(spark, docs, rows):
    more = [(1000 + i, " ".join(w), None) for i, w in enumerate(looping_texts())]
    table = spark.createDataFrame(more, "doc_id bigint, text string, source string").unionByName(
        docs, allowMissingColumns=True)
    want = []
    for doc_id, text, _ in [*more, *rows]:
        words = WORD.findall(text or "")
        runs = [(0, 20_000, 1)] if len(words) == 20_000 else plain_runs(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        want.append((doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                     hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                     hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()))
    assert sorted(map(tuple, jobs.run_digests(table).collect()), key=repr) == sorted(want, key=repr)
    assert jobs.run_digests(docs.limit(0)).count() == 0
