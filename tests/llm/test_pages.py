"""Operators on pages and conversations, odd rows included."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from sieve.llm import chat_perspectives, chat_repair, main_text, url_rules, warc
from sieve.session import scratch_path

PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies to make this site better for you and everyone.</div>
<div class="layout"><div class="sidebar"><p>Popular posts of the week that everyone has read.</p></div><div>
<h2>How rivers bend</h2><p>Rivers bend because the water on the outside of a curve runs faster and wears the bank.
<p>Yes.<p>On the inside it runs slower and leaves sand &amp; gravel, so the bend grows over the years.</div>
<section id="comments"><article class="comment"><p>Great article, thank you for all of this.</p></article></section>
</div><form><label>Name</label></form><footer>(c) 2020</footer>"""  # a made-up page without an article element


def test_main_text():
    assert main_text.main_text(PAGE).split("\n\n") == [
        "How rivers bend",
        "Rivers bend because the water on the outside of a curve runs faster and wears the bank.", "Yes.",
        "On the inside it runs slower and leaves sand & gravel, so the bend grows over the years."]
    assert main_text.main_text(None) == main_text.main_text("") == ""


RIVERS = ["How rivers bend", "Rivers bend because the water on the outside of a curve runs faster than elsewhere and wears "
          "the bank, above all in spring, when the snow melts in the hills.",
          "On the inside it runs slower and leaves sand and gravel, so the bend grows over the years until the river "
          "breaks through and leaves a lake behind."]


@pytest.mark.parametrize("before, after", [
    ('<div class="content-sidebar-wrap"><main class="content"><article>', "</article></main>"),
    ('<div class="layout sidebar-right"><div class="content">', "</div>"),
    ('<div class="layout sidebar-right"><div>', "</div>"),
    ('<div class="ads-on"><article>', "</article>"),
])
def test_words_of_outer_elements_do_not_hide_an_article(before, after):
    # a made-up page; what stands around the article is boilerplate
    page = f"""<nav><a href="/">Home</a></nav>{before}<div class="entry-header"><h1>{RIVERS[0]}</h1></div>
<p>{RIVERS[1]}</p><p>{RIVERS[2]}</p><div class="share">Share this page.</div>{after}
<div class="sidebar"><p>Popular posts of the week.</p><a href="/a">More of them</a></div>
<div class="cookie"><div class="text">We use cookies to make this site better for you.</div></div>
<div class="related"><article><a href="/b">How lakes fill</a><p>Lakes fill when more water comes than goes.</p></article>
</div></div><div id="comments"><article><p>Great article, thank you for all of this.</p></article></div>"""
    assert main_text.main_text(page).split("\n\n") == RIVERS


def test_formulas_stay_in_their_sentence():
    assert main_text.main_text(
        "<article><p>The sum <math><semantics><mrow><mi>a</mi><mo>+</mo><mi>b</mi></mrow>"
        '<annotation encoding="application/x-tex">a+b</annotation></semantics></math> is even.</p></article>'
    ) == "The sum a+b is even."


@pytest.mark.parametrize("html, text", [
    ("<p>Hello world.</p>", "Hello world."), ("<![endif--]><p>One.</p>", "One."), ("<![foo <p>One.</p>", "One."),
    ("<!-- a -- > b --><p>One.</p><!--><p>Two.</p>", "One.\n\nTwo."), ("<p>One.<!-- never > closed", "One. closed"),
    ("<p>1 < 2 &amp; 3 > 2.</p>", "1 < 2 & 3 > 2."), ("<p>One.</p><a href=\"http://a.b", "One."),
    ("<p>One.</p><textarea></p><nav></textarea><p>Two.</p>", "One.\n\nTwo."), ("<script>if (a<b) '<p>no</p>'", ""),
    ("<p title='a > b' class=x>One.</p></p x='>'>", "One."), ("<nav><a href=/>Home</a></nav>", ""),
])
def test_odd_markup_loses_no_text(html, text):
    # made-up sources; a comment that never ends stops at the next angle bracket
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("part", ["<a ", "</a ", "<!--", "<title>", "<a href=\"", "<a b='>' ", "<", "&", "<p>", " ", "<![", "<p"])
def test_malformed_pages_take_linear_time(part):
    started = time.process_time()
    text = main_text.main_text(part * 10_000 + "><p>The end of it.</p>")
    assert time.process_time() - started < 1
    assert text.endswith("The end of it.") or part in ("<a ", "<a href=\"", "<title>", "<a b='>' ")


def test_minimum_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 8)
        cost = [rng.uniform(-4, 4) for _ in range(n)]
        edges = main_text.neighbours([main_text.Block("x", 0, False, 0, rng.randint(0, 2)) for _ in range(n)])

        def total(labels):
            return sum(max(-c if k else c, 0) for c, k in zip(cost, labels)) + sum(
                w for i in range(n) for j, w in edges[i].items() if i < j and labels[i] != labels[j])

        best = min(map(total, itertools.product([False, True], repeat=n)))
        assert abs(total(main_text.minimum_cut(cost, [dict(e) for e in edges])) - best) < 1e-6


def test_archived_pages(spark, sf0001):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    response = {}
    for i, html in pages.items():
        response[html] = max(i, response.get(html, i))
    got = {r["page_id"]: tuple(r)[1:5] for r in warc.archived_pages(spark, sf0001).collect()}
    assert got == {i: (len(html), hashlib.sha1(html).hexdigest(), *(
        ("revisit", response[html]) if len(html) >= 1000 and response[html] != i else ("response", None)))
        for i, html in pages.items()}


def test_archives_keep_pages_without_an_id(spark):
    # made-up pages, two of them alike in all columns
    same = "y" * 1500
    rows = [(None, "http://a.b/", same), (None, "http://a.b/", same), (3, "http://a.b/", same), (None, None, None)]
    root = scratch_path(spark, "pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    got = [tuple(r)[:5] for r in warc.archived_pages(spark, root).collect()]
    digest = hashlib.sha1(same.encode()).hexdigest()
    assert sorted(got, key=str) == sorted([
        (3, 1500, digest, "response", None), (None, 1500, digest, "revisit", 3), (None, 1500, digest, "revisit", 3),
        (None, 0, hashlib.sha1(b"").hexdigest(), "response", None)], key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    for result in (main_text.extract_main_text(pages), warc.assemble_captures(warc.read_archives(spark, path)),
                   url_rules.judge_urls(pages), chat_perspectives.perspectives(turns), chat_repair.report_all(turns, turns)):
        assert result.count() == 0


def cheapest(turns):
    """The cheapest edits, then the first by their letters, by trying all in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        left = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else
                      "truncated" if left[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        for new in {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]:
            name = {"u": "user", "a": "assistant"}.get(new)
            if name:
                heapq.heappush(heap, (cost + 5, audit + "I", i, roles + new, [*lines, f"{name}:"]))
            if i < len(turns) and faults[i] in (None, "truncated"):
                _, role, text = turns[i]
                more = cost + 5 * (faults[i] == "truncated")
                if role[:1] == new:
                    heapq.heappush(heap, (more, audit + "K", i + 1, roles + new, [*lines, f"{role}:{text}"]))
                if name:
                    heapq.heappush(heap, (more + 1, audit + "R", i + 1, roles + new, [*lines, f"{name}:{text}"]))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, lines))


def test_chat_repair_finds_the_cheapest_edits(spark):
    rng, turns = random.Random(7), []  # made-up dialogues with all kinds of faults
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            turns.append((conv, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                          rng.choice(["Yes.", "No!", f"Line {turn}.", f"Line {turn}? \n", "cut off", " \t", ""])))
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    rows = {r["conv_id"]: r for r in chat_repair.report_all(table, table).collect()}
    assert len(rows) == 150
    for conv, r in rows.items():
        own = [t[1:] for t in turns if t[0] == conv]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == cheapest(own), own
    sound = chat_repair.repair(table).where("edit != 'D'").orderBy("conv_id", "place").groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "role"))), lambda t: t["role"][0:1]), ""))
    assert all(re.fullmatch("(s?(ua)+)?", r[1]) for r in sound.collect())


def test_chat_repair_of_odd_rows(spark):
    # made-up turns: without a number or an id, repeated, with gaps, and a conversation of no turns
    turns = [(1, None, "system", "Rules."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 6, "assistant", None),
             (None, 1, "user", "Hm."), (None, 2, "assistant", "Yes.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (None,), (5,), (5,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:8] for r in chat_repair.report_all(table, ids).collect()}
    assert got == {1: (3, 1, 1, 0, 1, 6, "RRDD"), None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 0, 0, "")}


def test_a_long_conversation_is_repaired_in_pieces(spark):
    n = 30_000  # a made-up dialogue over many Arrow batches in which every hundredth turn is lost
    table = spark.range(n).where("id % 100 != 50").selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Line ', id, '.') as text")
    row = chat_repair.report_all(table, table).first()
    assert (row["gaps"], row["illegal"], row["blank"]) == (n // 100, n // 100, 0)
    assert len(row["audit"]) >= n - n // 100 and row["cost"] <= 2 * n // 100


def test_archives_round_trip(spark):
    nasty = ["a\r\n\r\nWARC/1.1\r\nb\r\n", "\r\n\r\n", "", None, "\r", "é\r\n\r\n\r\n", "x" * 2000, "x" * 2000]
    pages = spark.createDataFrame([(i, f"http://a.b/{i}\r\nX: y", h) for i, h in enumerate(nasty)],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    rows = {r["capture"]: r for r in warc.assemble_captures(warc.read_archives(spark, path)).collect()}
    assert len(rows) == len(nasty)
    for i, html in enumerate(nasty):
        row, data = rows[f"urn:capture:{i}:main"], (html or "").encode()
        main = row["response"]
        assert (main["payload_bytes"], main["payload_sha1"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert main["type"] == ("revisit" if i == 6 else "response")
        assert i == 6 or bytes(main["payload"]) == data
        assert row["request"]["type"] == "request" and len(row["metadata"]) == 1


def test_url_rules(spark):
    urls = ["http://a.example.org/es/1?q", "HTTP://EXAMPLE.ORG/en/12", "x://example.org/en/2", "http://badexample.com/de/",
            "http://org", "no url", None, "http://xorg/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert got == {0: ("a.example.org", "example.org/es/", "block"), 1: ("example.org", "example.org/en/1", "block"),
                   2: ("example.org", "org/", "allow"), 3: ("badexample.com", "com/de/", "block"),
                   4: ("org", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("xorg", None, "allow")}


def test_perspectives(spark):
    # a made-up dialogue of three people, with a repeated and an unplaced turn
    turns = [(1, 0, "system", "Rules."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "cem", None),
             (1, 2, "bob", "Hello"), (1, None, "ann", "lost"), (2, 0, "system", "alone")]
    rows = chat_perspectives.perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    whole = {r["assistant"]: r for r in rows if r["part"] == 0}
    assert set(whole) == {"ann", "bob", "cem"} and len(rows) == 4
    for name, said in (("ann", "Hi"), ("bob", "Hello"), ("cem", "")):
        r = whole[name]
        assert r["n_turns"] == 4
        assert [r["text"][s["start"]:s["start"] + s["length"]] for s in r["mask"]] == [f"{said}<|end|>\n"]
        assert f"<|assistant {name}|>" in r["text"] and r["text"].count("<|user ") == 2


def test_perspectives_hold_the_whole_dialogue(spark):
    # a made-up dialogue in which ann speaks early, bob in between and cem at the end
    turns = [(1, i, "system" if i in (0, 699) else "ann" if i < 9 else "bob" if i < 690 else "cem", f"line {i}")
             for i in range(700)]
    turns += [(2, i, "ann" if i % 2 else "bob", f"line {i}") for i in range(250, 260)]
    rows = chat_perspectives.perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["conv_id"], r["assistant"]) for r in rows) == [
        (1, "ann"), (1, "bob"), (1, "cem"), (2, "ann"), (2, "bob")]
    for r in rows:
        own = [t for t in turns if t[0] == r["conv_id"]]
        assert re.findall("line [0-9]+", r["text"]) == [t[3] for t in own]
        assert [r["text"][s["start"]:s["start"] + s["length"]] for s in r["mask"]] == [
            f"{t[3]}<|end|>\n" for t in own if t[2] == r["assistant"]]
