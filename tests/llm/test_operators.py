"""The training-data operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from farebox.llm import (
    chat_examples, classifier_chain, curve_packing, decision_list, group_join, html_tree, huffman, queries, rule_ensemble,
    spaced_seeds, text_statistics, url_trees)
from farebox.llm.tokens import _word_merger, byte_pair_encoder, read_definition, tokenizer_path, word_encoder
from farebox.llm.words import word_slices
from farebox.sources.tables import write_table_version

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up words; texts are built from them so that copies and near copies are known.
PLAIN = [f"w{k}" for k in range(60)]
NEAR = PLAIN[:30] + ["changed"] + PLAIN[31:]
ODD_TEXTS = [
    (1, " ".join(PLAIN)), (2, " ".join(PLAIN).upper()), (3, " ".join(NEAR)), (4, None), (5, ""), (6, " \n\t"),
    (7, "one two"), (8, "ONE\ttwo"), (9, "one two three four five"), (10, "Ünïcode ß 漢字 😀 #$%\n\nline\nline\n"),
    (11, "again and again and again and again and again"), (12, " ".join(f"long{k % 5000}" for k in range(30_000))),
    (13, " ".join(reversed(PLAIN))), (13, " ".join(reversed(PLAIN))),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and extra columns named like the operators' own."""
    rows = [(i, t, None, 1, "x") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, token string, size int, ids string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def _shingles(text: str | None) -> set:
    words = WORDS.findall((text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicate_classes_equal_brute_force(docs, no_docs):
    sets = {i: _shingles(t) for i, t in ODD_TEXTS}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = group_join.near_duplicate_classes(docs).collect()
    assert len(got) == len(ODD_TEXTS)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert component[3] == 1 and component[8] == 7
    assert group_join.near_duplicate_classes(no_docs).count() == 0


def test_large_family_of_near_copies_is_one_class(spark):
    base = [f"b{k}" for k in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 120):
        words = list(base)
        words[i], words[(i * 37) % 150] = f"x{i}", f"y{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(base[:50] + [f"own{i}_{k}" for k in range(60)])) for i in range(40)]
    got = {r.doc_id: r.component_id for r in group_join.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i] for i in range(120)} == {0}
    assert all(got[1000 + i] == 1000 + i for i in range(40))


def test_text_statistics_equal_plain_counts(docs, no_docs):
    got = Counter(tuple(r)[:6] for r in text_statistics.text_statistics(docs).collect())
    want = Counter()
    for i, text in ODD_TEXTS:
        words = WORDS.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        found, inside = Counter(windows), set()
        for k, window in enumerate(windows):
            if found[window] > 1:
                inside.update(range(k, k + 5))
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        want[(i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
              len(lines) - len(set(lines)), len(inside))] += 1
    assert got == want
    assert text_statistics.text_statistics(no_docs).count() == 0


def _labelled(spark, n=600):
    """Made-up texts: every fifth is full of symbols (quality 0), every seventh holds an insult."""
    rows, labels = [], []
    for i in range(n):
        words = [f"word{(i * 31 + k * k) % 997}" for k in range(40)]
        if i % 5 == 0:
            words = [w + "$$%" for w in words]
        if i % 7 == 0:
            words[i % 40] = "nastyword"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 != 0), int(i % 7 == 0)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_decision_list_finds_the_symbol_rule(spark, docs, no_docs):
    texts, labels = _labelled(spark)
    got = decision_list.judge_quality(texts, labels).collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in got) and len(got) == 600
    odd = decision_list.judge_quality(docs, labels.where("false"))
    assert {r.doc_id for r in odd.where("base_failed").collect()} >= {4, 5, 6, 7, 8, 11}
    assert decision_list.judge_quality(no_docs, labels).count() == 0


def test_rule_ensemble_orders_held_out_texts(spark, docs, no_docs):
    texts, labels = _labelled(spark)
    got = rule_ensemble.score_quality(texts, labels).collect()
    held = [r for r in got if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert held and all(r.predicted == int(r.doc_id % 5 != 0) for r in held)
    assert all(0 <= r.score <= 1 for r in rule_ensemble.score_quality(docs, labels).collect())
    assert rule_ensemble.score_quality(no_docs, labels).count() == 0


def test_classifier_chain_finds_the_insult(spark, docs, no_docs):
    texts, labels = _labelled(spark)
    marked = labels.selectExpr("doc_id", "1 - quality AS low", "toxic")
    got = classifier_chain.score_categories(texts, marked, ["low", "toxic"]).collect()
    assert all((r.p_toxic > 0.3) == (r.doc_id % 7 == 0) for r in got) and len(got) == 600
    assert classifier_chain.score_categories(docs, marked.where("false"), ["toxic"]).where("p_toxic > 0").count() == 0
    assert classifier_chain.score_categories(no_docs, marked, ["toxic"]).count() == 0


def test_benchmark_is_found_despite_changed_words(spark, docs, no_docs):
    item = [f"q{k}" for k in range(24)]
    changed = list(item)
    changed[5], changed[17] = "other", "words"
    texts = spark.createDataFrame(
        [(1, "before " + " ".join(item).upper() + " after"), (2, "x y z " + " ".join(changed)),
         (3, " ".join(item[:6]) + " then nothing of it " * 5), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "too short")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.first_word for r in spaced_seeds.find_benchmark(texts, items).collect()}
    assert got.keys() == {(1, 7), (2, 7)} and got[1, 7] in range(1, 6)
    assert spaced_seeds.find_benchmark(docs, items).count() == 0
    assert spaced_seeds.find_benchmark(no_docs, items).count() == 0
    assert spaced_seeds.find_benchmark(texts, items.where("false")).count() == 0


@pytest.mark.parametrize("size", range(8, 21))
def test_every_allowed_change_of_a_benchmark_item_is_found(size):
    item = [f"q{k}" for k in range(size)]
    texts = [" ".join(["x", *("other" if k in changed else w for k, w in enumerate(item)), "y"])
             for changed in combinations(range(size), size // 5)]
    index = spaced_seeds.SeedIndex(pa.array([" ".join(item)]), np.array([1]))
    found = {words.first + row for words in word_slices(pa.array(texts)) for row, _ in index.search(words)}
    assert found == set(range(len(texts)))


def test_benchmark_passage_cut_off_by_the_edge_of_a_text(spark):
    item = [f"q{k}" for k in range(40)]
    rows = [(1, item[-16:] + ["and", "more"]), (2, ["some", "words"] + item[:16]), (3, item[10:20] + ["x"] + item[21:27]),
            (4, item[-15:] + ["and", "more"]), (5, ["some", "words"] + item[:15])]
    texts = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {tuple(r) for r in spaced_seeds.find_benchmark(texts, items).collect()}
    assert got == {(1, 7, 0, 16, 16), (2, 7, 2, 16, 16), (3, 7, 0, 17, 16)}


def test_short_benchmark_items_are_reported_but_drop_nothing(spark, tmp_path):
    long = " ".join(f"q{k}" for k in range(8))
    texts = spark.createDataFrame([(1, "is it Too  short or too short"), (2, "too shorty"), (3, "too"), (4, "short"),
                                   (5, f"a {long}"), (6, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "too short"), (2, "TOO short"), (3, "short"), (4, long), (5, None), (6, " ")],
                                  "item_id long, text string")
    got = {tuple(r) for r in spaced_seeds.find_benchmark(texts, items).collect()}
    assert got == {(1, 1, 2, 2, 2), (1, 2, 2, 2, 2), (1, 3, 3, 1, 1), (4, 3, 0, 1, 1), (5, 4, 1, 8, 8)}
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, texts, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 6}


def test_long_benchmark_is_searched_in_blocks_of_bytes(spark, monkeypatch):
    texts = [(i, " ".join(f"t{i}_{k}" for k in range(100))) for i in range(12)]
    fetched, searcher = [], spaced_seeds._searcher
    monkeypatch.setattr(spaced_seeds, "BLOCK_BYTES", 2000, raising=False)
    monkeypatch.setattr(spaced_seeds, "_searcher", lambda rows: fetched.append(rows.num_rows) or searcher(rows))
    found = spaced_seeds.find_benchmark(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(texts, "item_id long, text string"))
    assert len(fetched) > 1 and sum(fetched) == 12 and max(fetched) < 12
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(12)]
    assert "MapInArrow" not in found._jdf.queryExecution().toString()


def test_pipeline_stages_tell_null_and_shared_ids_apart(spark, tmp_path):
    # Made-up texts: none is like another, but for the named copies.
    a, b, c, d, leak = (" ".join(f"{name}{k}" for k in range(40)) for name in ("a", "b", "c", "d", "leak"))
    rows = [(None, a), (None, b), (None, leak), (1, c), (1, d), (1, leak), (2, a), (3, b + " more"), (4, "own"), (4, "own"),
            (5, None), (5, "")]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, texts, str(tmp_path))
    assert clean.columns == texts.columns
    assert Counter(map(tuple, clean.collect())) == Counter(r for r in rows if r[1] != leak)
    single = corpus_pipeline.drop_near_duplicates(spark, clean, str(tmp_path))
    assert Counter(map(tuple, single.collect())) == Counter(
        [(1, c), (1, d), (2, a), (3, b + " more"), (4, "own"), (5, None), (5, "")])


def test_huffman_files_give_back_the_ids(spark, docs, no_docs, tmp_path):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    huffman.write_ids(docs, path, str(tmp_path / "ids"))
    got = sorted(huffman.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    start = 0
    for r, (i, text) in zip(got, sorted(ODD_TEXTS, key=lambda x: x[0]), strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(want))
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        start += len(want)
    huffman.write_ids(no_docs, path, str(tmp_path / "none"))
    assert huffman.read_ids(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("limit", [4, 6, 20])
def test_code_lengths_fill_the_code_and_keep_the_limit(limit):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    lengths = huffman.code_lengths(counts, limit)
    used = lengths[counts > 0]
    assert lengths[0] == 0 and used.max() <= limit and (2.0 ** -used).sum() == 1


def test_packing_covers_every_id_once(docs, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = curve_packing.pack_along_curve(docs, path).collect()
    sequences, covered, totals = {}, Counter(), Counter()
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        covered[p.doc_id] += p.length
        totals[p.doc_id] = p.doc_tokens
    totals[13] *= 2  # this row is there twice
    assert covered == totals and covered[4] == covered[5] == 1
    for sequence, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 1024 or sequence == max(sequences)
    assert curve_packing.pack_along_curve(no_docs, path).count() == 0


SPECIAL_TEXTS = ["a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|> <|endoftext |>", "<|endoftext|>", "it's 12  \t\n x\u00a0\u2028y", "É é <|"]


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", byte_pair_encoder), ("word_bpe_49k.json", word_encoder)])
def test_ids_equal_the_tokenizers_library(name, encoder):
    from tokenizers import Tokenizer
    definition = read_definition(tokenizer_path(name))
    library, encode = Tokenizer.from_str(definition), encoder(definition)
    for text in [*SPECIAL_TEXTS, *(t for _, t in ODD_TEXTS if t)]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_words_merged_alone_have_the_ids_of_the_library():
    from tokenizers import Tokenizer
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))
    library, merge = Tokenizer.from_str(definition), _word_merger(definition)
    encode = word_encoder(definition)
    # Made-up words: letters alone, with accents, digits, marks and endings.
    for word in ["unterbrechung", "Straße", "ÀÉÎ", "we'll", "x1y22", "don't--stop", "zqxj" * 20, "a", "..."]:
        ids = library.encode(word, add_special_tokens=False).ids
        assert encode(word).tolist() == ids, word
        if word.isascii() and word.isalpha():
            assert [token.id for token in merge(word)] == ids, word


def test_later_tasks_use_what_the_word_encoder_learned(monkeypatch):
    from tokenizers import Tokenizer
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))
    encode = word_encoder(definition)
    assert word_encoder(read_definition(tokenizer_path("word_bpe_49k.json"))) is encode
    monkeypatch.setattr("farebox.llm.tokens.CACHED_PIECES", 3)
    library = Tokenizer.from_str(definition)
    for text in ["one two three", "four, two five", "two six seven eight nine", "one two three"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_ids_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [t for t in SPECIAL_TEXTS for _ in range(60)]
    pieces = curve_packing.pack_along_curve(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 64)
    got = {}
    for p in sorted(pieces.collect(), key=lambda p: (p.doc_id, p.start)):
        got.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    library = Tokenizer.from_file(path)
    assert got == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


@pytest.mark.parametrize("before, after", [("", ""), ("<div>", "</div>"), ("<table><tr><td>", "</td></tr></table>"),
                                           ("<center>", "</center>")])
def test_text_without_an_article_element_is_kept(before, after):
    # A made-up page whose text has no wrapper that names it.
    prose = "Sentence after sentence of the story goes on here. " * 6
    page = (f'<html><body><nav><a href="/">Home</a></nav>{before}<h1>Title</h1><p>{prose}</p><p>{prose}</p><p>Short end.</p>'
            f'{after}<footer>Imprint <a href="/t">Terms</a></footer></body></html>')
    got = html_tree.main_text(page, html_tree.learn_potentials(html_tree.labelled_pages()))
    assert got == f"Title {prose.strip()} {prose.strip()} Short end."


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = points[np.argsort(curve_packing.hilbert_index(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_chat_examples_give_back_conversations(spark):
    # Made-up turns that hold the template's own marks.
    tricky = ["\\### Assistant: </turn> ok", "####\\", "</turn>\n### user: x", "", None, "a\\/b"]
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(tricky)]
    rows += [(1, 6, "user", "left over"), (2, None, None, None), (2, 0, "a: \\b", "x"), (2, 0, "a: \\b", "x")]
    turns = spark.createDataFrame([(*r, "n") for r in rows], "conv_id long, turn int, role string, text string, upto string")
    examples = chat_examples.prefix_examples(turns)
    assert examples.where("conv_id = 1 AND loss_start IS NOT NULL").count() == 3
    got = {r.conv_id: r for r in chat_examples.conversations_of(examples).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:7]]
    assert got[1].replies == ["####\\", "", "a\\/b"]
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("a: \\b", "x"), ("a: \\b", "x")] and got[2].replies == []
    assert chat_examples.prefix_examples(turns.where("false")).count() == 0


def test_url_rules_and_trees(spark):
    rules = [url_trees.HostRule("allow", "org", "/"), url_trees.HostRule("block", "bad.org", "/x/"),
             url_trees.HostRule("block", "com", "/")]
    rows = [(1, "http://A.bad.ORG/x/1?q#f"), (2, "https://good.org/x/"), (3, "ftp://notbad.org/x/"), (4, None), (5, ""),
            (6, "no scheme/x"), (7, "http://spam.com/a"), (8, "http://other.net"), (8, "http://other.net")]
    rows += [(100 + k, f"http://site{k}.org/p/{k}") for k in range(30)]
    rows += [(200 + k, f"http://site{k}.com/p/{k}") for k in range(30)]
    urls = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_trees.judge_urls(urls, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert got[3].rule == got[2].rule == "org/" and got[7].verdict == "block"
    assert [(got[k].host, got[k].path, got[k].rule) for k in (4, 5, 6)] == [("", "", None)] * 3
    assert got[8].rule is None and got[8].verdict in ("allow", "block")
    assert url_trees.judge_urls(urls.where("false"), rules).count() == 0


def test_main_text_of_unseen_layouts(spark):
    # Made-up pages in layouts that the built-in examples do not have.
    prose = "Sentence after sentence of the story goes on here. " * 6
    page = (f'<!DOCTYPE html><head><style>p{{x}}</style><title>t</title></head><body><div role="navigation" class="menu">'
            f'<a href="/">Home</a></div><article><h1>A &amp; B</h1><p>{prose}<p>in<b>line</b>&nbsp;end'
            f'<div class="ad">Buy</div><script>var a="</p>";</script></article><div class="comments"><p>{prose}</p></div>'
            f'<footer>End</footer>')
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p>a</b></div><p <"), (5, "u", "<div>" * 3000 + "x")]
    got = {r.page_id: r.text for r in html_tree.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == f"A & B {prose.strip()} inline end"
    assert got[2] == got[3] == "" and len(got) == 5


@pytest.mark.parametrize("later", ["", '<svg><text>label</text></svg>'])
def test_text_after_a_self_closed_svg_is_kept(later):
    prose = "Sentence after sentence of the story goes on here. " * 6
    page = f'<body><article><svg class="icon" width="9"/><p>{prose}</p><svg/>{later}<p>The end.</p></article></body>'
    got = html_tree.main_text(page, html_tree.learn_potentials(html_tree.labelled_pages()))
    assert got == f"{prose.strip()} The end."


def test_tokenizer_files_are_named_by_the_environment():
    assert tokenizer_path("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")


def test_toxicity_is_scored_in_a_session_that_has_stored_a_table(spark, tmp_path):
    texts, labels = _labelled(spark, 200)
    write_table_version(texts, str(tmp_path / "texts"))  # observing a write changes the session for good
    got = queries.toxic_documents(texts, labels, keep=("text",)).collect()
    assert all(r.toxic == (r.doc_id % 7 == 0) and r.text for r in got) and len(got) == 200


def test_pipeline_stages_drop_toxic_and_poor_texts_only(spark, tmp_path):
    texts, labels = _labelled(spark)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    texts = texts.withColumn("kept", texts.doc_id % 2).withColumn("words", texts.text)  # names the operators use too
    polite = corpus_pipeline.drop_toxic(spark, texts, str(tmp_path))
    assert polite.columns == texts.columns
    assert {r.doc_id for r in polite.collect()} == {i for i in range(600) if i % 7}
    good = corpus_pipeline.drop_low_quality(spark, texts, str(tmp_path))
    assert good.columns == texts.columns
    assert sorted(map(tuple, good.collect())) == sorted(tuple(r) for r in texts.collect() if r.doc_id % 5)
