"""Corpus operators against brute-force versions, library encoders and held-out labels, on small rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamelens.llm import byte_bpe, decontamination, html_text, jobs, language_id, line_dedup, quality_model, quality_rules, quoted_threads, simhash, token_files
from gamelens.llm.components import components
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, kept string, n_words string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()


def some_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", ", "]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [some_text(rng, rng.choice([3, 30, 200])) for _ in range(60)]
    texts += [None, "", " \n\t", "É é 日本 🎉", "Shared line\n" + texts[0], " shared LINE \nmore", texts[1], texts[1] + "!", "x" * 50_000]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)] + [(5, texts[5], "repeated", None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.vocabulary(name)


def test_text_statistics(spark, docs):
    for row in docs.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.s.n_words, row.s.word_chars, row.s.n_dup_lines, row.s.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_keep_what_resembles_the_trusted_texts(spark, empty):
    rng = random.Random(4)
    good = [(i, " ".join(rng.choice(WORDS) for _ in range(80)), None, None) for i in range(40)]
    junk = [(100 + i, " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(80)), None, None) for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    rated = quality_rules.quality_rules(spark.createDataFrame(good + junk, SCHEMA), trusted)
    assert {r.doc_id for r in rated.where("kept").collect()} == set(range(40))
    assert quality_rules.quality_rules(empty, trusted).count() == 0


def test_quality_rules_keep_languages_with_few_trusted_texts(spark):
    rng = random.Random(11)
    spoken = {"aa": WORDS, "bb": [w[::-1] + "o" for w in WORDS]}
    good = [(i, " ".join(rng.choice(spoken[lang]) for _ in range(300)), lang) for i, lang in enumerate(["aa"] * 60 + ["bb"] * 60)]
    junk = [(200 + i, " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(300)), "aa") for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(90)], "doc_id long")
    rated = quality_rules.quality_rules(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), trusted)
    assert {r.doc_id for r in rated.where("kept").collect()} == set(range(120))


def test_every_trusted_text_counts(spark):
    table = spark.range(30000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 50).alias("text"))
    ratios = np.array(quality_rules.log_ratios(table, table.select("doc_id")))
    assert np.ptp(ratios[ratios != 0]) < 1e-9


@pytest.mark.parametrize("keep_first", [True, False])
def test_line_dedup(docs, empty, keep_first):
    key = lambda line: line.encode().strip(b" \t\n\x0b\f\r").lower()
    rows = sorted({(r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()})
    count = Counter(k for r in rows for k in {key(x) for x in r[2].split("\n")} if k)
    seen, want = set(), {}
    for known, doc, text in rows:
        kept = []
        for line in text.split("\n"):
            k = key(line)
            if count[k] < 2 or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        want[known, doc] = "\n".join(kept)
    for frequent in (1, 1000):
        out = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs, keep_first=keep_first, frequent_lines=frequent))
        assert out.count() == docs.count()
        assert {(r.doc_id is not None, r.doc_id or 0): r.text or "" for r in out.collect()} == want
    assert line_dedup.apply_bitmaps(empty, line_dedup.keep_bitmaps(empty)).count() == 0


def test_fingerprint_links_are_complete(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)}
    for value in list(values)[:60]:
        values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    assert {tuple(r) for r in simhash.fingerprint_links(table, 4).collect()} == want


def test_a_dense_cluster_is_joined_by_few_links(spark):
    rng = random.Random(14)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(900)}
    values |= {rng.getrandbits(64) for _ in range(300)}
    table = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long").checkpoint()
    every, few = simhash.fingerprint_links(table, 4), simhash.group_links(table, 4)
    assert {tuple(r) for r in components(few).collect()} == {tuple(r) for r in components(every).collect()}
    assert few.count() < len(values) * 10 < every.count()


def test_fingerprints_equal_a_bit_by_bit_count(docs):
    for row in docs.select("text", simhash.fingerprints(F.col("text"), 4).alias("got")).collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (row.text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.got & (2**64 - 1) == want


def test_thresholds_satisfy_the_pigeonhole_at_any_size():
    both = np.full((64, 64), 0.25) + np.eye(64) / 4
    for n in (1, 10**4, 10**8, 10**11):
        plan = simhash.plan_partitions(n, both * n, 4)
        assert sum(t + 1 for _, t in plan) == 5
        assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_groups_and_survivors(docs, empty):
    groups = {r.doc_id: r.component_id for r in simhash.simhash_groups(docs).collect()}
    assert groups[66] == groups[1] == 1 and groups[60] == groups[61] == groups[62] == 60
    left = simhash.one_per_group(docs)
    assert left.count() == len(set(groups.values())) and left.columns == docs.columns
    assert simhash.simhash_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(200, 100)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(71)} | {(100, 100), (200, 100)}


def test_benchmark_passages(spark, empty):
    rng = random.Random(6)
    name = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(6))
    items = [" ".join(name() for _ in range(rng.randint(8, 60))) + ". " + " ".join(name() for _ in range(4)) for _ in range(30)]
    filler = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    edited = lambda text: " ".join(w for i, w in enumerate(text.upper().split()) if i % 7 or i == 0)
    rows = [(i, f"{filler(rng.randint(0, 90))} {x}, {filler(50)}") for i, x in enumerate(items)]
    rows += [(100 + i, f"{filler(40)} {edited(x)} {filler(30)}") for i, x in enumerate(items)] + [(200 + i, filler(200)) for i in range(30)] + [(300, None), (301, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    for block in (1000, 10):
        found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(table, benchmark, block_items=block).collect()}
        assert found == {(i + more, i) for i in range(30) for more in (0, 100)}
    assert {r.doc_id for r in decontamination.remove_benchmark_documents(table, benchmark).collect()} == {*range(200, 230), 300, 301}
    assert decontamination.find_benchmark_passages(table, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0


def test_every_item_of_a_large_benchmark_is_found(spark):
    rng = random.Random(12)
    name = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(7))
    strong = [[name() for _ in range(6)] for _ in range(300)]
    items = [" ".join(x * 4) for x in strong] + [" ".join(name() for _ in range(20)) for _ in range(300)]
    # Words of other items stand next to each copy.
    rows = [(i, f"{' '.join(rng.choices(WORDS, k=30))} {rng.choice(strong)[0]} {x} {rng.choice(strong)[1]}") for i, x in enumerate(items)]
    table, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    for blocks in ({}, {"block_items": 1000}):
        found = decontamination.find_benchmark_passages(table, benchmark, **blocks).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(600)}


def test_long_and_reworded_items_are_found(spark):
    rng = random.Random(21)
    names = ["".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(3000)]
    filler = lambda: " ".join(rng.choices(WORDS + names, k=rng.randint(0, 120)))
    items = [rng.choices(WORDS, k=n // 3) + rng.choices(names, k=n - n // 3) for n in (12, 24, 64, 65, 100, 250, 600) for _ in range(15)]
    for item in items:
        rng.shuffle(item)

    def reworded(item):
        changed = set(rng.sample(range(len(item)), len(item) // 5))
        return ["reworded" if i in changed else word for i, word in enumerate(item)]

    rows = [(i, f"{filler()} {' '.join(x)} {filler()}") for i, x in enumerate(items)]
    rows += [(1000 + i, f"{filler()} {' '.join(reworded(x))} {filler()}") for i, x in enumerate(items)] + [(2000 + i, filler()) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    for sizes in ({}, {"block_items": 64, "portion_items": 300}):
        found = [(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(table, benchmark, **sizes).collect()]
        assert len(found) == len(set(found)) and all(doc % 1000 == item and doc < 2000 for doc, item in found)
        assert sum(doc < 1000 for doc, _ in found) == len(items)
        assert sum(doc >= 1000 for doc, _ in found) >= 0.9 * len(items)


def test_merge_replay_equals_the_library(docs):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    merges = byte_bpe.Merges(open(ranks, "rb").read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=merges.ranks, special_tokens={})
    rng = random.Random(7)
    signs = ["a", "b", "the", " ", "  ", "\n", "\t", "'s", "é", "ß", "日本", "🎉", "\x1c", "\xa0", "12", "!", "\r\n", "ти", "\x00"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)] + ["a" * 3000, " " * 999 + "x", None, ""]
    assert [x.tolist() for x in byte_bpe.Encoder(merges).encode(texts[:1500]) + byte_bpe.Encoder(merges).encode(texts[1500:])] == [library.encode_ordinary(x or "") for x in texts]
    ids = byte_bpe.encode(F.col("text"), ranks)
    for row in docs.select("text", ids.alias("ids")).select("text", byte_bpe.decode(F.col("ids"), ranks).alias("back")).collect():
        assert bytes(row.back).decode() == (row.text or "")


def test_texts_are_encoded_and_decoded_by_one_worker(docs):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    digests = jobs.encoded_digests(docs, ranks, keep_ids=True)
    assert digests._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    apart = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    assert digests.select("doc_id", "ids").exceptAll(apart).isEmpty() and digests.count() == apart.count()


def test_reading_merges_takes_little_memory():
    ranks = open(path("byte_bpe_multi_50k.tiktoken"), "rb").read()
    tracemalloc.start()
    byte_bpe.Merges(ranks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6, peak


def test_token_files(spark, docs, empty, tmp_path):
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert (token_files.unpack(*token_files.pack(values), len(values)) == values).all()
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    for name, table in (("some", docs), ("none", empty)):
        folder = str(tmp_path / name)
        token_files.write_token_files(table, folder, path("word_bpe_49k.json"), end_id=2)
        got = token_files.read_token_files(spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/ranks")).orderBy("start").collect()
        start = 0
        for row, (_, text) in zip(got, sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in table.collect()), strict=True):
            ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
            assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)


def test_main_text():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Big  title</h1><p>First &amp; <b>bold</b>\npart.<p>x</p><div class=comments><p>Nice!</p></div></article><aside>Other</aside><footer>&copy;</footer>"
    )
    assert html_text.main_text(page) == "Big title First & bold part. x"
    body = "<body><ul class=menu><li><a>a</a></ul>" + "<p>A long paragraph of plain text about something.</p>" * 3 + "<form><input></form></body>"
    assert html_text.main_text(body) == " ".join(["A long paragraph of plain text about something."] * 3)
    assert [html_text.main_text(x) for x in (None, "", "<", "<p", "plain text")] == ["", "", "<", "", "plain text"]


def test_languages_and_quality_on_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    path("piece_bpe_32k.model")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = jobs.document_languages(spark, folder).where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = jobs.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95


def test_forward_sum_covers_every_segmentation():
    pieces = language_id.Pieces.__new__(language_id.Pieces)
    pieces.number, pieces.other, pieces.none, pieces.longest = {"▁": 0, "a": 1, "aa": 2, "▁a": 3}, 4, 5, 2
    p = np.array([[0.1], [0.2], [0.3], [0.05], [0.01], [0.0]])
    want = 0.1 * (0.2 * 0.2 + 0.3) + 0.05 * 0.2
    assert np.exp(language_id.word_scores(["aa"], pieces, p))[0, 0] == pytest.approx(want)


def test_additive_model_learns_an_interaction():
    rows = np.random.default_rng(8).random((3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_quoted_messages_form_conversations(spark):
    rows = [(1, "Hello all\nhow are you"), (2, "> Hello  all\n> how ARE you\nFine, and you there?"), (3, ">> hello all\n>> how are you\n> fine, and you there?\nGood"), (4, None), (5, "> nobody wrote this\nhm"), (None, "x")]
    got = quoted_threads.rebuild_conversations(spark.createDataFrame(rows, "message_id long, text string"))
    assert {(r.message_id, r.conversation_id, r.depth, r.text) for r in got.collect()} == {
        (1, 1, 0, "Hello all\nhow are you"), (2, 1, 1, "Fine, and you there?"), (3, 1, 2, "Good"), (4, 4, 0, None), (5, 5, 0, "hm"), (None, None, None, "x")}
    assert quoted_threads.rebuild_conversations(got.select("message_id", "text").limit(0)).count() == 0


def test_replies_between_quoted_parts(spark):
    # Messages made up for this test.
    rows = [
        (1, "Shall we meet on Monday?\nWho brings the slides?\n\nThe room is booked."), (2, "Lunch is at noon."),
        (3, "> Shall we meet on Monday?\nYes.\n> The room is booked.\nThank you."), (4, "> Who brings the slides?\nI do."), (5, "> thank you.\nWelcome"),
    ]
    got = quoted_threads.link_replies(spark.createDataFrame(rows, "message_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(3, 1), (4, 1), (5, 3)}


def test_a_common_line_decides_no_reply(spark):
    # Messages made up for this test.
    rows = [
        (1, "Mix the flour with the eggs.\nBake for an hour.\nThanks"), (2, "> Does anybody know when the train to the coast leaves?\n> Thanks\nAt noon."),
        (3, "> Bake for an hour.\n> Thanks\nHow hot?"),
    ]
    got = quoted_threads.link_replies(spark.createDataFrame(rows, "message_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(3, 1)}


def test_replies_to_repeated_texts(spark):
    # Messages made up for this test: copies of one conversation, and one greeting below different quotes.
    copies = [(10 * i + j, text) for i in range(1, 300) for j, text in enumerate(["Hello", "> Hello\nHi there", ">> Hello\n> Hi there\nBye"])]
    others = [(5000, "One"), (5001, "Two"), (5002, "> One\nHello"), (5003, "> Two\nHello"), (5004, ">> One\n> Hello\nYes")]
    got = quoted_threads.link_replies(spark.createDataFrame(copies + others, "message_id long, text string"))
    want = {(i, i - 1) for i, _ in copies if i % 10} | {(5002, 5000), (5003, 5001), (5004, 5002)}
    assert {tuple(r) for r in got.collect()} == want


def test_conversation_roots_of_long_and_wide_trees(spark):
    parent = {i: i - 1 for i in range(2, 80)} | {i: 200 for i in range(201, 230)} | {300: 40}
    messages = spark.createDataFrame([(i,) for i in (1, 200, 400, *parent)], "message_id long")
    replies = spark.createDataFrame(list(parent.items()), "message_id long, parent_id long")

    def climb(i: int, depth: int = 0) -> tuple[int, int]:
        return climb(parent[i], depth + 1) if i in parent else (i, depth)

    got = quoted_threads.conversation_roots(messages, replies).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in got} == {i: (parent.get(i), *climb(i)) for i in (1, 200, 400, *parent)}
    assert len(got) == len(parent) + 3


LINE = "A paragraph of the article with a good number of words in it, as usual."
LINKS = "".join(f"<li><a href=x>{word}</a>" for word in WORDS[:5])


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>@<p>@</article></div>", "@ @"),
    ("<article class='post no-sidebar'><p>@<p>Yes.</article>", "@ Yes."),
    ("<form><nav><a>Home</a></nav><article><p>@</article></form>", "@"),
    ("<form><ul>LINKS</ul><div><p>@<p>@</div><input></form>", "@ @"),
    ("<article><p class=share>Share this<p>@</article>", "@"),
    ("<ul><li class=related>Other<li>More</ul><article><p>@</article>", "@"),
    ("<article><div class=article-header><h1>Title</h1></div><p>@</article>", "Title @"),
    ("<article><header><h1>Title</h1></header><p>@</article>", "Title @"),
    ("<title>T<body><p>@", "@"),
    ("<article><div><p>@</div></div></section><p>@</article>", "@ @"),
    ("<article><table><tr><td>@<td>@<tr><td>Sum</table></article>", "@ @ Sum"),
    # Pages without articles: only the ratios tell the content.
    ("<div><a>Home</a></div><div id=x><h1>Title</h1><p>@<p>Yes.<p>@</div><div>(c) 2020</div>", "Title @ Yes. @"),
    ("<div><ul>LINKS</ul></div><h1>Title</h1><div><p>@<p>@</div><div><ul>LINKS</ul></div>", "Title @ @"),
    ("<div><p>@<ul>LINKS</ul><p>@</div>", "@ @"),
    ("<div><p>@</div><div class=comments><article class=comment><p>@<p>@<p>@</article></div>", "@"),
])
def test_content_of_a_page(page, text):
    fill = lambda x: x.replace("@", LINE).replace("LINKS", LINKS)
    assert html_text.main_text(fill(page)) == fill(text)


def test_ratios_choose_the_content(monkeypatch):
    page = f"<div><ul>{LINKS}</ul></div><div><p>{LINE}<p>{LINE}</div><div>(c) 2020</div>"
    assert html_text.main_text(page) == f"{LINE} {LINE}"
    monkeypatch.setattr(html_text, "content_lines", lambda ratios: [True] * len(ratios))
    assert html_text.main_text(page) != f"{LINE} {LINE}"


def test_pages_of_any_size_and_shape(spark):
    rng = random.Random(13)
    signs = ["<p>", "</p>", "<div class=ad>", "</div>", "<li>", "<ul>", "</ul>", "<b>", "</b>", "<article>", "</article>", "<![x[", "]]>", "<!--", "-->", "&amp", "a b", "<", "<td", ">", "<title>", "</table>"]
    pages = [None, "", " "] + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(500)]
    pages += ["<div>" * 20000 + LINE, "<b>" * 20000 + "</p>" * 20000, "<article>" + f"<p>{LINE}" * 20001]
    table = spark.createDataFrame([(i, page) for i, page in enumerate(pages)], "page_id long, html string")
    got = {r.page_id: r.text for r in table.select("page_id", html_text.extract(F.col("html")).alias("text")).collect()}
    assert got == {i: html_text.main_text(page) for i, page in enumerate(pages)}
    assert [got[0], got[1], got[2]] == ["", "", ""] and got[len(pages) - 1] == " ".join([LINE] * 20001)
    assert table.limit(0).select(html_text.extract(F.col("html"))).count() == 0


def test_unknown_sections_of_a_page_are_passed_over():
    text = "A long enough line of the article, with words in it."
    assert html_text.main_text(f"<article><![foo[ x ]]><p>{text}</p><![if IE]><p>{text}</p><![endif]></article>") == f"{text} {text}"


def test_one_letter_makes_a_language(spark):
    # Made-up texts of two made-up languages.
    vocabulary = language_id.read_vocabulary(path("piece_bpe_32k.model"))
    rows = [(i, "sun and moon" if i % 2 else "sol et luna", "aa" if i % 2 else "bb") for i in range(40)]
    languages, probability = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary)
    texts = spark.createDataFrame([("m²",), ("12 ²",), (None,)], "text string")
    found = [r[0] for r in texts.select(language_id.identify(F.col("text"), vocabulary, languages, probability).getField("lang")).collect()]
    assert found[0] in ("aa", "bb") and found[1:] == ["und", "und"]
