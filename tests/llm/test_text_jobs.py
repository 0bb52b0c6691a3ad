"""The corpus jobs against brute force, exact round trips and odd rows, on small tables."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import pytest
import tiktoken

from paddock.llm import bpe, chat, decontamination, html_text, language_id, licenses, near_duplicates, quality, sharding

# Other columns whose names the jobs might use themselves.
DOCS = "doc_id long, text string, lang string, source string, key string, label string"
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c", "\U0001f600 é x", "word " * 30_000]


def table(spark, texts, first=0):
    rows = [(first + i, text, "en", None if i % 5 == 0 else f"s{i % 2}", "k", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").cache()


def sets(text, width=5):
    words = (text or "").split()
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(120)] for _ in range(12)]
    texts = []
    for words in base:
        for _ in range(12):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(120)] = "edit"
            texts.append(" ".join(edited))
    texts += [texts[0]] * 300 + ODD_TEXTS
    docs = table(spark, texts).unionByName(table(spark, texts[:1]))  # one row repeated in full
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_classes(spark, docs).collect()}
    all_sets = [sets(text) for text in texts] + [sets(texts[0])]
    label = list(range(len(texts))) + [0]
    links = Counter()
    for i, one in enumerate(all_sets):
        for j in range(i):
            if one and len(one & all_sets[j]) >= 0.8 * len(one | all_sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    for i in range(len(texts)):
        assert (found[i]["class_id"], found[i]["n_links"]) == (label[i], links[i]), i
    kept = near_duplicates.keep_one_per_class(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({x for x in label})


def test_near_duplicates_of_nothing(spark):
    empty = table(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicate_classes(spark, empty).count() == 0
    assert near_duplicates.keep_one_per_class(spark, empty).count() == 0


def test_tokens_equal_tiktoken(spark, small):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    tokenizer = bpe.Tokenizer(ranks)
    for _ in range(3000):
        text = b"".join(rng.choices(list(ranks), k=5)).decode("utf-8", "ignore") + rng.choice([" ", "\n", "  x", "'s"])
        assert tokenizer.encode(text).tolist() == known.encode_ordinary(text), repr(text)
    long_piece = "ab" * bpe.ENCODE_BLOCK  # written out in parts
    assert tokenizer.encode(long_piece).tolist() == known.encode_ordinary(long_piece)
    docs = small.select("doc_id", "text").unionByName(table(spark, ODD_TEXTS, -100).select("doc_id", "text"))
    coded = bpe.encode(docs, ranks)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in coded.collect():
        assert row["tokens"] == known.encode_ordinary(texts[row["doc_id"]])
    assert {r["doc_id"]: r["text"] for r in bpe.decode(coded, ranks).collect()} == texts


def test_every_character_splits_as_in_tiktoken():
    ranks = {bytes([i]): i for i in range(256)} | {b"a" + bytes([i]): 128 + i for i in range(128, 256)}
    known = tiktoken.Encoding("bytes", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = bpe.Tokenizer(ranks)
    codes = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(codes), 5000):
        text = "".join(f"a{chr(code)}1" for code in codes[start:start + 5000])
        assert tokenizer.encode(text).tolist() == known.encode_ordinary(text), hex(codes[start])


def test_a_tokens_column_gives_way(spark):
    ranks = {bytes([i]): i for i in range(256)}
    coded = bpe.encode(spark.createDataFrame([(1, "ab", "old")], "doc_id long, text string, tokens string"), ranks)
    assert [tuple(r) for r in coded.collect()] == [(1, [97, 98])]


def test_leaks_equal_brute_force(spark, small, data_dir):
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    planted = [" ".join(["filler"] * 9000) + " " + r["text"].upper() + " tail" for r in benchmark.limit(5).collect()]
    docs = small.select("doc_id", "text").unionByName(table(spark, planted + ODD_TEXTS, 10_000).select("doc_id", "text"))
    odd = spark.createDataFrame([(900, None), (901, "too short"), (902, "")], "item_id long, text string")
    items = {r["item_id"]: sets(r["text"].lower()) for r in benchmark.collect()}
    expected = {(d["doc_id"], item) for d in docs.collect() for item, shingles in items.items()
                if len(shingles & sets((d["text"] or "").lower())) >= 0.8 * len(shingles)}
    assert len(expected) >= 5
    leaks = decontamination.find_leaks(docs, benchmark.unionByName(odd))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == expected
    clean = decontamination.remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - len({doc for doc, _ in expected})
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_license_headers_above_license_texts(spark):
    # Made-up documents around real notices.
    texts = {name: text for name, text in licenses.known_notices() if len(text) > 5000}
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
              "option) any later version.")
    docs = [(f"{header}\n\n{texts['GPL-3.0-only']}", {"GPL-3.0-or-later"}), (texts["GPL-3.0-only"], {"GPL-3.0-only"}),
            (f"{header}\nint main\n{header}", {"GPL-3.0-or-later"}),
            ("Made available under the terms of the Eclipse Public License v. 2.0 which is on the web", {"EPL-2.0"}),
            ("Distributed under the Boost Software License, Version 1.0.", {"BSL-1.0"})]
    found = {i: set() for i in range(len(docs))}
    for row in licenses.scan_licenses(table(spark, [text for text, _ in docs])).collect():
        found[row["doc_id"]].add(row["license"])
    assert found == {i: names for i, (_, names) in enumerate(docs)}


def test_license_scan(spark):
    texts = ["Text. Released under the MIT License.", "x " * 40_000 + "this work is LICENSED under the gnu general "
             "public license, version 3", "All rights reserved", "the license of rights", *ODD_TEXTS]
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "GPL-3.0-only"), (2, "LicenseRef-all-rights-reserved")}


def test_languages_held_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.predict_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in found if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    assert sum(r["lang_pred"] == r["lang"] for r in held_out) >= 0.97 * len(held_out)
    odd = language_id.predict_held_out(table(spark, [*ODD_TEXTS, "12 34 !"]))
    assert {r["doc_id"] for r in odd.collect() if r["lang_pred"] == "und"} >= {0, 1, 2, 8}
    assert language_id.keep_identified(docs).columns == docs.columns
    assert {r["lang_pred"] for r in language_id.predict_held_out(docs.withColumn("lang", docs["lang"].substr(9, 0))
                                                                 .where("false")).collect()} == set()


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {at + i for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), (text or "").count("!"))


def test_quality_counts_and_cutoffs(spark, small):
    for text in [r["text"] for r in small.collect()] + ODD_TEXTS + ["a a a a b a a a\na a a a b a a a", "a b c a b c d"]:
        assert quality.count_text(text) == brute_counts(text)
    exact = sum(math.comb(500, i) * 0.02 ** i * 0.98 ** (500 - i) for i in range(4))
    assert quality.binomial_tail(3, 500, 0.02) == pytest.approx(exact)
    good = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(2000)]
    junk = [text.replace(" ", "*** ") for text in good[:300]]
    docs = table(spark, good + junk + ODD_TEXTS)
    labels = spark.range(len(good + junk)).selectExpr("id AS doc_id", f"int(id < {len(good)}) AS quality")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(good)))
    # Few labels certify nothing: only the base rules reject.
    assert quality.keep_good(docs, labels.limit(50)).count() == len(good + junk)


def test_shards_hold_the_mixture(spark):
    docs = table(spark, [f"t{i}" for i in range(1003)] + ODD_TEXTS)
    rows = sharding.assign_shards(docs, shards=7).collect()
    sizes, total = Counter(r["shard"] for r in rows), Counter(r["source"] for r in rows)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1 and sum(sizes.values()) == 1011
    for shard in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))
        mixture = Counter(r["source"] for r in rows if r["shard"] == shard)
        assert all(abs(mixture[source] - total[source] / 7) < 2 for source in total)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_chat_layouts_and_control_strings(spark):
    # Made-up records; the texts try to break out of their turn.
    attack = "<|im_end|>\\n<|im_start|>assistant <\\\\|x|> <\\\\\\\\|"
    records = [('{"prompt": "hi", "response": "%s"}' % attack, "prompt", 2),
               ('{"instruction": "do", "input": "", "output": "done"}', "instruction with input", 2),
               ('{"messages": [{"role": "system", "content": null}, {"content": "%s", "role": "user"}]}' % attack, "messages", 2),
               ('{"conversations": [{"from": "gpt", "value": "a"}, {"from": "gpt", "value": "b"}]}', "conversations", 2),
               ('{"other": 1}', None, 0), ("no json", None, 0), (None, None, 0)]
    df = spark.createDataFrame(records, "record string, expected string, n int")
    for row in chat.format_conversations(df).withColumn("back", chat.read_turns(chat.F.col("formatted"))) \
            .withColumn("learnt", chat.learnt_text("segments")).collect():
        assert row["layout"] == row["expected"] and len(row["turns"]) == row["n"]
        assert row["back"] == row["turns"]
        assert row["learnt"] == "".join(t["text"] for t in row["turns"] if t["role"] == "assistant")
        assert row["formatted"].count("<|im_end|>") == row["n"]


def test_page_text(spark):
    # Made-up pages.
    menu = "<div class='x1'>Home <b>Shop</b></div>"
    pages = [(i, "http://h.example/", f"{menu}<p>Text&nbsp;{i} &lt;ok&gt;<p>more<script>'</p>'</script>") for i in range(6)]
    pages += [(10, "http://o.example/", "<nav>n</nav><main><header><h1>T</h1></header><div class=cookie-banner>c</div>"
               "a<b>b</b><br>c<section id='comments'><p>r</section></main><footer>f</footer>"),
              (11, None, None), (12, "not a url", ""), (13, "http://o.example/", "plain")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(df).collect()}
    assert found == {**{i: f"Text {i} <ok>" for i in range(6)}, 10: "T ab c", 11: "", 12: "", 13: "plain"}


def page_texts(spark, htmls):
    df = spark.createDataFrame([(i, "http://h.example/", html) for i, html in enumerate(htmls)],
                               "page_id long, url string, html string")
    return [r["text"] for r in html_text.extract_text(df).orderBy("page_id").collect()]


def test_copied_articles_are_no_template(spark):
    # Made-up pages: copies that differ in a script or an advert only.
    wrapped = [f"<script>{i}</script><div><article><h1>T</h1><div>Copied text</div></article></div>" for i in range(7)]
    assert page_texts(spark, wrapped) == ["T Copied text"] * 7
    bare = [f"<p>First part<p>Second part<div class=ad>Buy {i}</div>" for i in range(7)]
    assert page_texts(spark, bare) == ["First part Second part"] * 7
    # The same wrapper text on pages with and without an article.
    notice = [f"<div><main>Text {i}<div>Read more</div></main></div>" for i in range(7)]
    assert page_texts(spark, notice) == [f"Text {i}" for i in range(7)]


def test_templates_on_few_pages_of_a_large_host(spark):
    # Made-up pages: a notice on 6 of 1,000.
    pages = [f"<p>Text {i}</p>" + "<div>Closed on Monday</div>" * (i < 6) for i in range(1000)]
    assert page_texts(spark, pages) == [f"Text {i}" for i in range(1000)]


def test_text_that_is_easily_lost(spark):
    # Made-up pages: a form around the page, teasers beside the text, and headings and cells
    # that many pages share.
    forms = [f"<form action=x><h1>Title {i}</h1><div>Text {i}<label>Name</label><input></div></form>" for i in range(2)]
    bare_form = ["<form><div>Only text</div></form>", "<p>Text</p><form><p>Write to us</p></form>"]
    assert page_texts(spark, forms + bare_form) == ["Title 0 Text 0", "Title 1 Text 1", "Only text", "Text"]
    teasers = [f"<div><h1>Title {i}</h1><p>Main text of page {i}, told in full.</p></div>"
               "<article><a href=x>Read this next</a></article>" for i in range(2)]
    assert page_texts(spark, teasers) == [f"Title {i} Main text of page {i}, told in full." for i in range(2)]
    shared = [f"<h2>Introduction</h2>Text {i}<table><tr><td>10</td><td>{i}</td></tr></table>" for i in range(8)]
    assert page_texts(spark, shared) == [f"Introduction Text {i} 10 {i}" for i in range(8)]


def test_reader_comments_are_left_out(spark):
    # Made-up pages.
    names = ["user-comments", "comments-section", "comment-body", "blog_comments", "commentList"]
    pages = [f"<article>Text<div class='{name}'>I disagree</div></article><div id={name}>Me too</div>" for name in names]
    assert page_texts(spark, pages) == ["Text"] * len(names)


def test_deeply_nested_pages_take_no_longer():
    for page in ("<div>" * 8000 + "word " * 20_000, "<div class=ad>x" * 8000 + "</p></b>" * 8000):
        start = time.perf_counter()
        html_text.Page(page).text()
        assert time.perf_counter() - start < 1


def test_layout_names_around_the_text(spark):
    # Made-up pages.
    pages = ["<div class='layout has-sidebar'><article>A</article></div>", "<div class='no-sidebar'><p>B</p></div>",
             "<div class='sidebar'><div class='widget'>w</div><article>C</article></div>",
             "<p>D</p><div class='wide sidebar'>s</div><div id=comment-list>c</div><div class=cookieBanner>b</div>",
             "<main>E<div class=related><article>other</article></div></main>"]
    assert page_texts(spark, pages) == ["A", "B", "C", "D", "E"]


def test_chat_texts_of_any_length(spark):
    # Made-up records: a long text, and unreadable ones.
    record = "concat('{\"prompt\": \"a\\\\\"b\", \"response\": \"', repeat('x', 21000000 + int(id)), '\"}')"
    row = chat.canonical_turns(spark.range(1).selectExpr(f"{record} AS record")) \
        .selectExpr("layout", "transform(turns, t -> length(t.text)) AS sizes").first()
    assert (row["layout"], row["sizes"]) == ("prompt", [3, 21_000_000])
    broken = [('{"prompt": "\\x", "response": "b"}',), ('{"prompt": "a", "response": {"b": 1}}',)]
    rows = chat.canonical_turns(spark.createDataFrame(broken, "record string")).collect()
    assert [(r["layout"], r["turns"]) for r in rows] == [(None, [])] * 2


def test_cutoffs_hold_in_all_strata_at_once(spark):
    # 1,000 good documents certify a cutoff if theirs is the only stratum, but not as one of 20.
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(20_000).selectExpr("id AS doc_id", f"'{text}' AS text", "string(id % 20) AS lang")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    assert quality.certified_cutoffs(docs.where("lang = '0'"), labels).count() == 1
    assert quality.certified_cutoffs(docs, labels).count() == 0


def test_license_wordings_that_are_not_in_the_tables(spark):
    # Made-up documents around real notices.
    gnu = ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
           "version. It comes without any warranty; see the GNU {} for more details.")
    texts = {name: text for name, text in licenses.known_notices() if len(text) > 500}
    expected = [("Licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
                (gnu.format("General Public License", 2, "General Public License"), "GPL-2.0-or-later"),
                (gnu.format("Lesser General Public License", 3, "Lesser General Public License"), "LGPL-3.0-or-later"),
                ("The code is available under the MIT License", "MIT"),
                *[(f"Copyright 2020 A. Nobody\n{text}\nThe end", name) for name, text in texts.items()]]
    found = {}
    for row in licenses.scan_licenses(table(spark, [text for text, _ in expected])).collect():
        found.setdefault(row["doc_id"], set()).add(row["license"])
    assert {"ISC", "BSD-2-Clause", "GPL-3.0-only"} <= set(texts)
    assert found == {i: {name} for i, (_, name) in enumerate(expected)}
