"""Corpus operators against plain-Python versions, on rows made up for the test."""

import collections
import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from turnstile.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_groups,
    jobs,
    license_scan,
    line_templates,
    mixing,
    quality_model,
    quality_rules,
    sharding,
    token_store,
)
from turnstile.session import fresh_dir

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "row string, digest int, score string, copies string, rank int")
EXTRA = ("extra", 1, "extra", "extra", 2)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rnd = random.Random(7)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(30, 120))) for _ in range(60)]
    near = [t.replace(t.split()[9], "changed", 1) for t in texts[:10]]
    return [None, "", " \n\t ", "one", "two words", "É  x　y\r\n\x1cz 'll", "SAME Text here", "same text HERE",
            "same text here", "w " * 30_000, *texts, *near, *texts[:5]]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, copies, near copies, a very long text, a null id, a repeated row, clashing names."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 0, *EXTRA)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "en", "s0", 0, *EXTRA), rows[12]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def test_exact_copies(docs, empty):
    def key(text):
        return hashlib.sha256(re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()).hexdigest()

    rows, groups = exact_dedup.mark_copies(docs).collect(), collections.defaultdict(list)
    for r in docs.collect():
        groups[key(r["text"])].append(r["doc_id"])
    assert len(rows) == docs.count()
    for r in rows:
        ids = groups[r["text_sha256"]]
        assert (r["group_size"], r["keep_id"]) == (len(ids), max(ids, key=lambda i: -1 if i is None else i))
    assert collections.Counter(r["text_sha256"] for r in rows if r["kept"]) == collections.Counter(dict.fromkeys(groups, 1))
    stay = exact_dedup.drop_copies(docs)
    assert stay.columns == docs.columns and stay.count() == len(groups)
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_shards(docs, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = texts_of(docs)
    assert all(r["size"] == 16 + len((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert sharding.assign_shards(empty, 4).count() == 0


def test_bounded_loads():
    rnd = random.Random(1)
    cells = [(c, rnd.randint(1, 1000)) for c in range(8 * 1024)]
    placed = sharding.place_cells(cells, 8, 8 * 1024)
    loads = collections.Counter()
    for cell, size in cells:
        loads[placed[cell]] += size
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 8


def test_few_documents_move_to_an_added_shard(spark):
    many = spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', int(id % 50)) AS text")
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(many, n).collect()} for n in (10, 11))
    assert set(after.values()) == set(range(11))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_mix(spark, docs, empty):
    rnd = random.Random(3)
    many = spark.createDataFrame([(i, "w " * rnd.randint(1, 40), f"s{i % 4}") for i in range(4000)],
                                 "doc_id bigint, text string, source string")
    rows = mixing.mix_report(many, [3, 1, 2], 1.5, 2.0).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert len(rows) == 4000 and all(abs(taken[s] - target[s]) < 0.01 * target[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(target))
    assert sorted(rows) == sorted(mixing.mix_report(many, [3, 1, 2], 1.5, 2.0).collect())
    assert mixing.mix_report(docs, [3, 1, 2], 1.5, 2.0).count() == docs.count()
    assert mixing.mix_documents(docs, [3, 1, 2], 1.5, 2.0).columns == docs.columns
    assert mixing.mix_report(empty, [3, 1, 2], 1.5, 2.0).count() == 0


def test_mix_prefers_long_documents(spark):
    many = spark.createDataFrame([(i, "word " * (20 if i % 2 else 300), "s") for i in range(2000)],
                                 "doc_id bigint, text string, source string")
    mix = {"weights": [1], "total_share": 0.5, "most": 2.0, "preference": jobs.mix_preference()}
    taken = {r["doc_id"] for r in mixing.mix_report(many, **mix).collect() if r["taken"]}
    assert sum(i % 2 == 0 for i in taken) > 2 * sum(i % 2 for i in taken)
    assert {r["doc_id"] for r in mixing.mix_documents(many, **mix).collect()} == taken


def test_byte_bpe(docs, empty):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.load_ranks(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = texts_of(docs)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    assert sorted(rows, key=repr) == sorted(byte_bpe.encode_documents(docs, path, decoded=True).collect(), key=repr)
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert r["decoded"] == text.encode()
    rnd = random.Random(5)
    odd = ["".join(rnd.choice(" aab'sÉgn\n\t　.1!\0") for _ in range(40)) for _ in range(500)] + ["a" * 3000]
    for text, ids in zip(odd, byte_bpe.Encoder(ranks).encode([t.encode() for t in odd]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_encoded_pieces_are_right_after_some_were_dropped(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 20)
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.load_ranks(path)
    encoder, texts = byte_bpe.Encoder(ranks), [t.encode() for t in made_up_texts() if t]
    for _ in range(2):
        assert [encoder.encode([t])[0] for t in texts] == byte_bpe.Encoder(ranks).encode(texts)


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_store(spark, docs, empty, planes):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    tokenizer, texts, folder = Tokenizer.from_file(path), texts_of(docs), fresh_dir(spark, "tokens")
    token_store.write_tokens(docs, folder, path, 1, planes)
    rows = token_store.read_tokens(spark, folder).orderBy("start").collect()
    at = 0
    assert [r["doc_id"] for r in rows] == sorted([r["doc_id"] for r in rows], key=lambda i: -1 if i is None else i)
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert r["start"] == at and ids == [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        at += len(ids)
    assert len(rows) == docs.count()
    token_store.write_tokens(empty, fresh_dir(spark, "tokens"), path, 1, planes)


def test_word_encoder_equals_the_tokenizer(monkeypatch):
    """Words of mixed scripts, special tokens and contractions, with tables too small to keep them all."""
    monkeypatch.setattr(token_store, "KEPT_WORDS", 500)
    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as file:
        settings = file.read()
    tokenizer, encoder, rng = Tokenizer.from_str(settings), token_store.WordEncoder(settings), random.Random(3)
    assert encoder.cutter is not None
    letters = [*map(chr, range(0x21, 0x250)), *"'sSre019|<>.,aeiou" * 20, *"ΑΣςΆéẞﬁ中", "\u0301", "\u2003", "\x1c", "\x00"]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(6000)]
    words += ["<|endoftext|>", "a<|ENDOFTEXT|>b", "I'LL've", "don'tx", "\u00a0"]
    rng.shuffle(words)
    texts = ["", *(" \n".join(words[i:i + 40]) for i in range(0, len(words), 40))]
    for start in range(0, len(texts), 20):
        some = texts[start:start + 20]
        for text, ids in zip(some, encoder.encode([t.encode() for t in some]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_classifier(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.01"
    corpus, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    model = quality_model.fit(corpus, labels, learn)
    held = quality_model.with_score(corpus, model, ["doc_id"]).select("row.doc_id", "score") \
        .join(labels, "doc_id").where(~learn).collect()
    assert np.mean([(r["score"] >= 0.3) == r["quality"] for r in held]) > 0.9
    kept = quality_model.keep_good(docs, model, 0.0)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert quality_model.keep_good(empty, model, 0.3).count() == 0
    assert quality_model.train([])[1] == 0.0


def test_quality_rules(docs, empty):
    def counts(text):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(covered))

    texts, rows = texts_of(docs), quality_rules.judge(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) \
            == counts(texts[r["doc_id"]] or "")
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge(empty).count() == 0


def linked_groups(rows):
    """Size of each document's shingle set and the smallest id it is linked with, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_sets_share_a_listed_piece():
    rnd = np.random.default_rng(3)
    common, linked = rnd.random(2 ** jaccard_groups.TABLE_BITS) < 0.3, 0
    for size in np.exp(rnd.uniform(0, 6.5, 3_000)).astype(int):
        a = np.unique(rnd.integers(0, 2 ** 64, size, np.uint64))
        kept, new = len(a) - rnd.integers(0, len(a) // 5 + 1), rnd.integers(0, len(a) // 4 + 1)
        b = np.unique(np.r_[rnd.permutation(a)[:kept], rnd.integers(0, 2 ** 64, new, np.uint64)])
        if jaccard_groups.similar(a, b):
            linked += 1
            assert np.intersect1d(*(jaccard_groups.listed_pieces(s, common) for s in (a, b))).size
    assert linked > 1_000


def test_unrelated_texts_with_common_phrases_share_no_list(spark):
    """Made-up texts of phrases that many texts use: single shingles are shared everywhere, pieces hardly ever."""
    rnd = random.Random(5)
    phrases = [" ".join(f"p{i}w{j}" for j in range(6)) for i in range(2_000)]
    rows = [(i, " ".join(rnd.choice(phrases) for _ in range(50))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    common = spark.sparkContext.broadcast(jaccard_groups.common_shingles(docs))
    lists = jaccard_groups.shared_lists(jaccard_groups.describe_sets(docs, common))
    assert lists.count() < len(rows) * 4


def test_links_between_components_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "BLOCK", 3)
    base = np.arange(100, dtype=np.uint64)
    # Component 1 has ten sets, of which only the last is similar to that of component 2; component 3 is far from all.
    sets = {i: base + np.uint64(1_000 * i) for i in range(10)} | {20: base + np.uint64(9_005), 30: base + np.uint64(50_000)}
    table = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in sets.items()], "set_no bigint, shingles binary")
    members = spark.createDataFrame([(max(1, i // 10), i) for i in sets], "component bigint, set_no bigint")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "component bigint, other bigint")
    found = jaccard_groups.links_between(pairs, members, table).collect()
    assert [sorted(r) for r in found] == [[9, 20]]


def test_sketches_rule_out_half_alike_texts_but_no_link(spark):
    """Made-up sets that share a piece: a family whose members have 60 % in common, and for each a near copy."""
    rnd, rows = np.random.default_rng(4), []
    shared = rnd.integers(0, 2 ** 64, 300, np.uint64)
    for i in range(1, 41):
        own = np.unique(np.r_[shared, rnd.integers(0, 2 ** 64, 100, np.uint64)])
        for number, s in ((i, own), (i + 100, np.unique(np.r_[own[:-20], rnd.integers(0, 2 ** 64, 20, np.uint64)]))):
            rows.append((7, number, number, len(s), jaccard_groups.sketch(s).tolist()))
    entries = spark.createDataFrame(rows, "piece bigint, component bigint, set_no bigint, size int, sketch array<bigint>")
    copies = {(i, i + 100) for i in range(1, 41)}
    assert {tuple(r) for r in jaccard_groups._component_pairs(entries).collect()} == copies
    pairs = entries.select(F.col("set_no").alias("a")).crossJoin(entries.select(F.col("set_no").alias("b")))
    assert {tuple(r) for r in jaccard_groups.possible_pairs(pairs, entries).collect()} == copies


def test_links_of_many_near_copies_are_reduced(spark):
    """Each of 200 sets has met the same 20; the links left connect the same sets."""
    links = [(a, b) for a in range(20) for b in range(20, 220)] + [(900, 901), (902, 901)]
    links = spark.createDataFrame(links, "a bigint, b bigint")
    assert jaccard_groups.fewer_links(links).count() < 230
    found = {r["set_no"]: r["component"] for r in jaccard_groups._components(links).collect()}
    assert found == dict.fromkeys(range(220), 0) | dict.fromkeys((900, 901, 902), 900)


def test_near_duplicates(docs, empty):
    rows = docs.where("doc_id IS NOT NULL")
    expected = linked_groups([(r["doc_id"], r["text"]) for r in rows.collect()])
    found = jaccard_groups.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert all((r["n_shingles"], r["component_id"]) == expected[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert jaccard_groups.keep_one_of_each(docs).columns == docs.columns
    assert jaccard_groups.near_duplicate_groups(empty).count() == 0


def test_recurring_lines(spark, docs, empty):
    rows = [(i, f"own line number {'abcdefghij'[i % 10]}{i} of this text\nsubscribe to our weekly letter\n"
                f"posted by user {chr(97 + i)}x in the forum\nlast words {chr(97 + i)} {chr(98 + i)}") for i in range(25)]
    texts = spark.createDataFrame([*rows, (99, None), (100, "")], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(texts).collect()}
    assert found[99]["text"] is None and found[100]["text"] == "" and len(found) == 27
    assert all(found[i]["text"] == f"last words {chr(97 + i)} {chr(98 + i)}" for i in range(25))
    copies = spark.createDataFrame([(i, "a whole text that was copied") for i in range(50)], "doc_id bigint, text string")
    assert line_templates.drop_recurring_lines(copies).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_templates.drop_recurring_lines(docs).count() == docs.count()
    assert line_templates.drop_recurring_lines(empty).count() == 0


def kept_lines(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r["doc_id"]: r["text"].split("\n") for r in line_templates.drop_recurring_lines(rows).collect()}


def test_several_templates_in_one_leaf(spark):
    """Lines made up for the test, all with the same opening and, by kind, the same length."""
    names = [f"{a}{b}" for a in "abcdef" for b in "uvwxyz"]
    prose = [f"It was a {n}ish {n}ness." for n in names]
    other = [f"posted by user {n} {n}ly {n}ed {n}ing" for n in names]
    forum = [f"posted by user {n} in the forum" for n in names[:25]]
    blog = [f"posted by user {n} on my blog" for n in names[:25] for _ in range(3)]
    found = kept_lines(spark, [f"{line}\nown {i}" for i, line in enumerate([*prose, *other])]
                       + [f"{line}\nthe {'x' * i} end" for i, line in enumerate([*forum, *blog])])
    kept = {line for lines in found.values() for line in lines}
    assert kept >= {*prose, *other}
    assert not kept & {*forum, *blog}
    thread = "\n".join(f"posted by user {n} in the forum" for n in names)
    assert kept_lines(spark, [thread, "another text"])[0] == thread.split("\n")


def test_template_with_a_word_changed_anywhere(spark):
    words = "this made up notice has many words and each text that holds it has another one of them changed".split()
    lines = [" ".join([*words[:at], "x" * (i + 1), *words[at + 1:]]) for i in range(64) for at in [3 + i % 16]]
    found = kept_lines(spark, [f"{line}\n{'y' * (i + 1)}" for i, line in enumerate(lines)])
    assert all(found[i] == ["y" * (i + 1)] for i in range(64))


def test_short_lines_recur(spark):
    found = kept_lines(spark, [f"Les.\nown{chr(97 + i)}\n\nAnd more.\nItem {i}\nend of {'x' * (i + 1)}" for i in range(20)])
    assert all(found[i] == [f"own{chr(97 + i)}", "", f"Item {i}", f"end of {'x' * (i + 1)}"] for i in range(20))


def test_rows_of_numbers_stay(spark):
    found = kept_lines(spark, [f"{i} {i + 5} {7 * i}\nkg {i} {i * i} 3\n1 2 3 4\npage {i} of {i + 9}" for i in range(25)])
    assert all(found[i] == [f"{i} {i + 5} {7 * i}", f"kg {i} {i * i} 3"] for i in range(25))


def test_license_notices(spark):
    texts = ["Some prose.\nReleased under the MIT License.\nMore prose.", "All rights reserved.",
             "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.",
             "His driving licence was taken away on Monday.", "Nothing of the kind.", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(rows).collect()}
    assert [found[i]["families"] for i in range(7)] == [
        ["mit"], ["all-rights-reserved"], ["apache", "cc-by-nc"], [], [], [], []]
    assert found[3]["n_unknown"] == 1 and found[4]["n_unknown"] == 0


def test_wrapped_license_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.")
    prose = ("All of the village had rights to the meadow, and copyright was no concern of theirs. The general public came "
             "to see the source of the river, and a licence was granted to use the software of the mill free of charge.")
    texts = [f"Some prose.\n\n{textwrap.fill(notice, width)}\n\nMore prose."
             for notice in (mit, bsd, gpl, prose) for width in (40, 70, 78)]
    texts.append("Copyright (c) 2015 The Authors. All rights\nreserved.\n" + textwrap.fill(bsd, 70))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(rows).collect()}
    assert [found[i]["families"] for i in range(12)] == [["mit"]] * 3 + [["bsd"]] * 3 + [["gpl"]] * 3 + [[]] * 3
    assert [found[i]["n_notices"] for i in range(9)] == [1] * 9
    assert "bsd" in found[12]["families"]


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = texts_of(spark.read.parquet(f"{folder}/documents.parquet"))
    assert rows and all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)


def test_a_shared_id_does_not_take_a_unique_text_along(spark):
    words = [f"w{i}" for i in range(60)]
    # Made-up rows: id 2 stands for a near copy of id 1 and for a text of its own; one row has no id.
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (2, " ".join(words[::-1])), (None, " ".join(["x", *words])),
            (3, None), (3, " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("my col", F.lit(1))
    kept = jaccard_groups.keep_one_of_each(docs)
    assert sorted(((r[0], r[1]) for r in kept.collect()), key=repr) == sorted([rows[0], rows[2], *rows[4:]], key=repr)
    model = np.zeros(2 ** quality_model.BITS, np.float32), 0.0
    assert quality_model.keep_good(docs, model, 0.3).columns == docs.columns
    assert quality_model.keep_good(docs, model, 0.3).count() == len(rows)
