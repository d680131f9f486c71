"""Operators on documents against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from frame_checks import assert_same, duck
from pyspark.sql import functions as F

import corpus_pipeline
from sieve.llm import (
    exact_dedup, harmonic_packing, jaccard_join, licence_scan, merkle_manifest, mixing, packing, token_quality)
from sieve.llm.common import lookup

SCHEMA = "doc_id long, text string, source string, n_words string, node string, row string"
WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS * 3)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts for the test: nulls, empty and long texts, copies, near
    copies, a repeated row, and columns named like those the operators use."""
    near = " ".join([*WORDS[:30], "changed", *WORDS[31:]])
    texts = [None, "", " \t\n", "a b", " ".join(WORDS), near, " ".join(WORDS), "A B", "a b", LONG * 60, LONG * 60,
             "Under the MIT License, or the mit\nlicense; Apache License too.", "x y z\nx y z\n\nq"]
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 4}", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "a b", "s1", "x", "x", "x")], SCHEMA).repartition(3).cache()


def test_exact_duplicates(spark, sf001, docs):
    assert_same(exact_dedup.exact_duplicates(spark, sf001), duck(sf001), exact_dedup.EXACT_DUPLICATES_SQL)
    groups = exact_dedup.duplicate_groups(docs, block_bytes=16).collect()
    texts = Counter(r["text"] or "" for r in docs.collect())
    assert sorted(r["group_size"] for r in groups) == sorted(n for n in texts.values() for _ in range(n))
    assert sum(r["kept"] for r in groups) == len(texts)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 2, 5, 6, 7, 8, 10, 11, 12]


def components(rows: list[tuple]) -> dict:
    """Near duplicates by comparing every pair."""
    sets, root = {}, {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
        root[i] = i
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates(spark, docs):
    rng = np.random.default_rng(4)
    base = [rng.integers(0, 300, 60) for _ in range(6)]
    rows = []
    for i in range(240):
        words = base[i % 6].copy()
        words[rng.integers(0, 60, i % 5)] = 999
        rows.append((100 + i, " ".join(map(str, words[:60 - i % 17]))))
    own = [(r["doc_id"], r["text"]) for r in docs.where("doc_id is not null").collect()]
    table = spark.createDataFrame(own + rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(table).collect()}
    assert got == components(own + rows)


def test_frequent_keys_are_joined_like_others(spark):
    rows = spark.range(5000).selectExpr("if(id < 3000, 7, if(id < 4000, null, id)) as k", "id as v")
    facts = spark.createDataFrame([(7, "a"), (4500, "b"), (9999, "c")], "k long, f string")
    for how in ("inner", "left"):
        got, want = lookup(rows, facts, "k", how), rows.join(facts, "k", how)
        assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_source_mix(docs):
    rows = mixing.mix(docs).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()), key=repr)
    total = sum(r["size"] for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"]] += r["taken"]
    assert all(abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS for s, t in targets.items())


def test_documents_without_an_id_are_mixed_too(spark):
    rows = [(i if i % 2 else None, f"text {i} " + "word " * 30, "s") for i in range(20)]  # made-up texts
    docs = spark.createDataFrame([*rows, (None, None, "s")], "doc_id long, text string, source string")
    assert sorted(map(tuple, mixing.remixed(docs).collect()), key=str) == sorted(rows, key=str)


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    votes = [53, 24, 23, 7, 1, 0]
    for seats in (0, 1, 5, 40, 107):
        df = spark.createDataFrame([(1, i, float(v), seats) for i, v in enumerate(votes)],
                                   "g int, k int, votes double, seats int")
        got = {r["k"]: r["quota"] for r in mixing.apportion(df, ["g"], "k", "votes", "seats").collect()}
        want = Counter()
        for _ in range(seats):
            want[max(range(6), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
        assert got == {i: want[i] for i in range(6)}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(table).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in table.collect():
        ids = np.array([*vocabulary.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[r["doc_id"]], key=lambda p: p["piece"])
        assert [zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in own] == [
            p["ids_crc32"] for p in own]
        assert sum(p["length"] for p in own) == len(ids) and all(p["length"] == 1024 for p in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_packing_takes_long_white_space(spark):
    rows = [(1, " " * 2_000_000 + "x"), (2, "a")]  # made-up texts; one library gives up on the first
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r["length"] for r in pieces if r["doc_id"] == 1) == 2_000_001  # two million tokens and the end id


def test_harmonic_packing(docs):
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = "ΑΣ İs \u0301x\u00a0y\u0085z <|endoftext|>'S DON'T\x1c12\x00."  # made-up text of unusual characters
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select(
        "doc_id", F.when(F.col("doc_id") == 7, odd).otherwise(F.col("text")).alias("text"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in harmonic_packing.pack(table, capacity=256).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in table.collect():
        ids, at = np.array([*vocabulary.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(pieces[r["doc_id"]], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:at].tobytes())
        assert at == len(ids)
    sizes = Counter()
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        sizes[at] += 1
    assert set(sizes) <= {1 << b for b in range(9)} and sizes[256] > sum(sizes.values()) / 2
    with pytest.raises(ValueError):
        harmonic_packing.pack(table, capacity=1000)


def hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([hashed("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def test_merkle_manifest(spark):
    # made-up rows: sources of 1, 16, 17 and 4,400 documents, one of them null, one empty
    sizes = {"one": 1, None: 16, "": 17, "many": 4400}
    rows = [(None if i == 5 else i, s, None, i, None if i % 7 == 0 else f"Täxt {i}") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(7)
    leaves = docs.select("*", merkle_manifest.leaf(*map(F.col, merkle_manifest.FIELDS)).alias("leaf"))
    found = merkle_manifest.manifest(leaves)
    assert found.columns == [*leaves.columns, "subroot", "root", "proof"]
    got = {(r["source"], r["doc_id"]): r for r in found.select("*", merkle_manifest.fold(
        F.col("leaf"), F.col("proof")).alias("folded"), merkle_manifest.proof_digest(F.col("proof")).alias("digest")).collect()}

    trees, order = {}, [None, "", "many", "one"]
    for s in order:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[s] = own, levels([hashed("".join(
            "-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in own])
    top = levels([trees[s][1][-1][0] for s in order])
    for at, s in enumerate(order):
        own, tree = trees[s]
        for i, row in enumerate(own):
            beside, k = [], i
            for nodes, k0 in ((tree, i), (top, at)):
                k = k0
                for level in nodes[:-1]:
                    beside += [n for j, n in enumerate(level) if j // 16 == k // 16 and j != k]
                    k //= 16
            r = got[s, row[0]]
            assert (r["leaf"], r["subroot"], r["root"], r["folded"], r["digest"]) == (
                tree[0][i], tree[-1][0], top[-1][0], top[-1][0], hashed("".join(beside)))


def test_manifest_of_repeated_and_no_rows(spark, docs):
    leaves = docs.select("*", merkle_manifest.leaf(F.col("doc_id"), F.col("text")).alias("leaf"))
    rows = merkle_manifest.manifest(leaves).select(
        "root", merkle_manifest.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(rows) == leaves.count() and {r["folded"] for r in rows} == {rows[0]["root"]}
    assert merkle_manifest.manifest(leaves.where("doc_id = -1")).count() == 0


def test_quality_measures(docs):
    for r in token_quality.quality(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), len("".join(words)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    noise = "".join(chr(33 + i * 7919 % 90) for i in range(3000))  # made-up keyboard noise
    assert not token_quality.judge(" ".join(re.findall(".{9}", noise)), os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))[6]


@pytest.mark.parametrize("text", [
    # made-up prose and the first article of the Universal Declaration of Human Rights
    "Sáng nay trời mưa nhỏ, mẹ tôi dậy sớm để nấu phở cho cả nhà. Mùi nước dùng thơm lan khắp căn bếp, còn em gái tôi "
    "thì vẫn ngủ say. Sau bữa sáng, bố chở tôi đến trường bằng chiếc xe máy cũ. Đường phố đông người, ai cũng vội vã.",
    "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền lợi. Mọi con người đều được tạo hoá ban "
    "cho lý trí và lương tâm và cần phải đối xử với nhau trong tình bằng hữu. Ai cũng được hưởng những quyền tự do này.",
    "Gbogbo ènìyàn ni a bí ní òmìnira; iyì àti ẹ̀tọ́ kọ̀ọ̀kan sì dọ́gba. Wọ́n ní ẹ̀bùn ti làákàyè àti ti ẹ̀rí-ọkàn, ó sì yẹ "
    "kí wọn ó máa hùwà sí ara wọn gẹ́gẹ́ bí ọmọ ìyá. Ní àárọ̀ yìí, màmá mi lọ sí ọjà láti ra ẹja àti ẹ̀fọ́. "
    "Òjò ń rọ̀, ṣùgbọ́n ọ̀pọ̀lọpọ̀ ènìyàn ló wà níbẹ̀. Ó pàdé ọ̀rẹ́ rẹ̀ kan, wọ́n sì sọ̀rọ̀ fún ìgbà pípẹ́ nípa àwọn ọmọ wọn.",
    "Watu wote wamezaliwa huru, hadhi na haki zao ni sawa. Wote wamejaliwa akili na dhamiri, hivyo yapasa watendeane "
    "kindugu. Asubuhi hii mama alikwenda sokoni kununua samaki na mboga, kisha akarudi nyumbani kupika chakula cha "
    "mchana kwa watoto wake. Baada ya chakula tulikwenda shambani pamoja na babu, tukavuna mahindi mpaka jioni.",
], ids=["vietnamese", "vietnamese-2", "yoruba", "swahili"])
def test_clean_prose_in_latin_script_is_kept(text):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for prose in (text, text.upper(), unicodedata.normalize("NFD", text)):
        assert token_quality.judge(prose, vocabulary)[5:8] == (False, True, "latin")
    misread = text.encode().decode("latin-1")
    assert text.isascii() or not token_quality.judge(misread, vocabulary)[6]


@pytest.mark.parametrize("signs", ["&&&", "***", " |", "$$$ ###", "%"])
def test_text_torn_apart_by_signs_is_rejected(signs):
    # made-up prose with signs after every word, and with prices and other figures
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = ("Rivers bend because the water on the outside of a curve runs faster than elsewhere and wears the bank, above "
             "all in spring, when the snow melts in the hills. On the inside it runs slower and leaves sand and gravel, so "
             "the bend grows over the years until the river breaks through and leaves a small lake behind.").split()
    assert token_quality.judge(" ".join(words), vocabulary)[6]
    assert token_quality.judge(" ".join(words) + " Profits rose by 5% to $3 million, or $12 a share. # * R&D", vocabulary)[6]
    assert not token_quality.judge(" ".join(w + signs for w in words), vocabulary)[6]


def test_token_bands_part_good_from_poor_documents(spark, sf001):
    judged = token_quality.token_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    passed = judged.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert {r[0]: r[1] for r in passed} == {0: 0.0, 1: 1.0}


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "aăâbcdđeêghiklmnoôơpqrstuưvxyáàảãạấầẩẫậéèẻẽẹếềểễệ"])
def test_random_letters_are_rejected(letters):
    rng = random.Random(3)
    noise = " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(80))  # made-up noise
    assert not token_quality.judge(noise, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))[6]


def test_licences(spark, docs):
    found = {r["doc_id"]: r for r in licence_scan.find_licences(docs).collect()}
    assert [(m["label"], m["start"]) for m in found[11]["matches"]] == [("mit", 2), ("mit", 6), ("apache", 8)]
    assert not found[0]["matches"] and found[0]["n_words"] == 0
    for i, notice in enumerate(licence_scan.NOTICES):
        text = f"some words before {notice.text} and after"
        index = licence_scan.RareWordIndex((*licence_scan.NAMES, *licence_scan.NOTICES))
        assert i + 3 in {m.notice for m in index.find(licence_scan.words_of(text))}


@pytest.mark.parametrize("label, text", [
    ("cc", "Except where noted, this work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License."),
    ("epl", "made available under the terms of the Eclipse Public License v2.0 which is available at"),
    ("boost", "Distributed under the Boost Software License, Version 1.0. (See accompanying file)"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of this software."),
    ("cddl", "subject to the terms of the Common Development and Distribution License (the License)"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies of the Software."),
    ("bsd", "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"),
])
def test_more_licences_and_later_parts(label, text):
    index = licence_scan.RareWordIndex((*licence_scan.NAMES, *licence_scan.NOTICES))
    assert {index.notices[m.notice].label for m in index.find(licence_scan.words_of(text))} == {label}


def test_every_licence_is_known_by_any_of_its_paragraphs():
    index = licence_scan.RareWordIndex((*licence_scan.NAMES, *licence_scan.NOTICES, *licence_scan.paragraphs()))
    for notice in licence_scan.paragraphs():
        text = licence_scan.words_of(f"some words before {notice.text} and after")
        assert notice.label in {index.notices[m.notice].label for m in index.find(text)}
    # made-up prose about licences and the law
    prose = ("The court held that the software was used without permission, and that the licence did not cover copies made "
             "for any purpose other than research. The author may distribute the work, but no warranty is given, and "
             "the terms and conditions of the contract apply to all copies. You can read the source code free of charge.")
    assert not index.find(licence_scan.words_of(prose))


def test_base_places_equal_a_plain_search(spark, sf001):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in licence_scan.licence_scan(spark, sf001).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        at = [i for i, _ in places]
        assert tuple(r)[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None),
                                 ",".join(sorted({label for _, label in places})))
        assert {label for _, label in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_empty_tables(spark, docs):
    none = docs.where("doc_id = -1")
    for result in (exact_dedup.duplicate_groups(none), jaccard_join.near_duplicates(none), mixing.mix(none),
                   packing.pack(none), harmonic_packing.pack(none), token_quality.quality(none), licence_scan.find_licences(none)):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.pinned(stage(spark, table, ""), "stage")
        assert table.columns == docs.columns
    assert {"sequence_id", "offset"} <= set(corpus_pipeline.pack_sequences(spark, table, "").columns)
