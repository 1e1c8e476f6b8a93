"""Each corpus operator against a plain version of what it computes, on small made-up rows with odd ones among them."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from tracegraph.llm import (exact_duplicates, html_content, mixing, near_duplicates, packing, repeated_passages,
                            spot_signatures, toxicity, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = re.compile(r"[\x20\x09-\x0D]")

# A table with the columns that the operators add themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, size string, component_id string, bucket string, kept string"


def sentence(rng, n):
    return " ".join(rng.choice("alder birch Cedar elm fir hazel oak. pine rowan willow yew the of and".split()) + str(rng.randrange(40)) * rng.randrange(2)
                    for _ in range(n))


def texts():
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 5, 40, 60, 90, 120, 200, 300)]
    out = base + [None, "", " \t\n", "one", "One", "été naïve \U0001f600", base[3], base[3].replace(" ", "\n "), base[4].upper()]
    for text in base[4:]:
        words = text.split()
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
        out.append(" ".join(words[:50] + sentence(rng, 30).split()))
    return out + [sentence(rng, 4000)]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts(), start=-3))


@pytest.fixture(scope="module")
def docs(spark, rows):
    sources = ["b", "a", None, "é"]
    return spark.createDataFrame([(i, t, "en", sources[i % 4], "x", "x", "x", "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b], changed = component[a], True
    found = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(sets[i]), component[i], i == component[i]) for i in sets}
    assert len(set(component.values())) < len(component) - 5
    assert near_duplicates.near_duplicates(empty).count() == 0


def variant(rng, words, changes):
    """The words with some of them replaced, at least five apart: each change takes five shingles."""
    words = list(words)
    for k in rng.sample(range(2, len(words) - 2, 5), changes):
        words[k] = f"new{rng.randrange(10 ** 9)}"
    return words


def test_near_duplicates_among_texts_of_one_template(spark):
    # Made-up pages of one template, 0.80 to 0.85 alike; only the last two are more alike.
    rng = random.Random(8)
    template = [f"w{k}" for k in range(900)]
    pages = [variant(rng, template, changes) for changes in [12] * 79 + [7, 7]]
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(pages)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert found == {i: min(i, 79) for i in range(81)}


@pytest.mark.parametrize("chunk_chars", [37, exact_duplicates.CHUNK_CHARS])
def test_exact_duplicates_match_grouping(docs, rows, empty, chunk_chars):
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    found = exact_duplicates.exact_duplicates(docs, chunk_chars)
    assert {tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == expected
    twice = exact_duplicates.exact_duplicates(docs.unionByName(docs), chunk_chars).filter("kept")
    assert twice.count() == len(groups)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_repeated_passages_match_window_counts(docs, rows, empty):
    words = {i: WORD.findall(t or "") for i, t in rows}
    counts = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = set()
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - 34):
            if counts[tuple(w[k:k + 35])] > 1:
                keep[k:k + 35] = [False] * 35
        expected.add((i, len(w), len(w) - sum(keep), " ".join(x for x, y in zip(w, keep) if y)))
    assert {tuple(r) for r in repeated_passages.remove_repeated_passages(docs).collect()} == expected
    assert sum(r[2] for r in expected) > 500
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_difference_cover_meets_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_mix_reaches_targets(docs, rows, empty):
    found = mixing.mix_sources(docs, leaf_rows=4).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5), leaf_rows=4).collect())
    assert {(r.doc_id, r["size"]) for r in found} == {(i, len(WORD.findall(t or ""))) for i, t in rows}
    sources = ["b", "a", None, "é"]
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        s = sources[r.doc_id % 4]
        size[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken <= 2 * r["size"]
    # Share by weight again and again, as long as a source would exceed twice its size.
    weights = dict(zip(["a", "b", "é", None], (3, 1, 2, 3)))
    left, full = 1.5 * sum(size.values()), {}
    while True:
        level = left / sum(w for s, w in weights.items() if s not in full)
        over = [s for s, w in weights.items() if s not in full and level * w > 2 * size[s]]
        if not over:
            break
        for s in over:
            full[s] = 2 * size[s]
            left -= full[s]
    for s in size:
        assert target[s] == pytest.approx(full.get(s, level * weights[s]))
        assert abs(taken[s] - target[s]) <= max(r["size"] for r in found if sources[r.doc_id % 4] == s) / 2 + 1
    assert mixing.mix_sources(empty).count() == 0


def test_pieces_join_to_the_tokens(docs, rows, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), most=64).collect()
    found = collections.defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) // 4 and p.length & (p.length - 1) == 0 and p.length <= 64
        found[p.doc_id] += p.token_ids
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in found.items()} == {
        i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.pack(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_long_runs_of_white_space_are_tokenized():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = packing.load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    run = " \n\t" * 400000
    for text in (run, "a" + run, run + "b", f"a{run} b{run}\nc ", f"a{run}<|endoftext|>{run}d"):
        assert packing.token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_fingerprints_compare_with_the_next_document(docs, rows, empty):
    order = sorted(rows, reverse=True)
    expected = {}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        expected[i] = text[:len(text) - half] + following[:half]
    found = spot_signatures.compare_with_next(docs).collect()
    assert {r.doc_id: r.edited_text for r in found} == expected
    marks = {r.doc_id: r.signatures for r in found}
    assert all(marks[i] == marks[j] for i, a in rows for j, b in rows if a == b)
    assert all(bool(marks[i]) == bool(WORD.findall(t or "")) for i, t in rows)
    assert spot_signatures.compare_with_next(empty).count() == 0


def test_url_rules_and_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "https://a.example.com/en/x?q#f", None), (2, "http://www.EXAMPLE.com/en/x", ""), (3, "no scheme", "x"), (4, None, None),
        (5, "http://x.org/1", link.format("http://example.com/en/bad")), (6, "https://x.org/1/", None),
        (7, "http://y.org/", link.format("http://x.org/1")), (8, "http://y.org", link.format("http://shop.com/ok")),
        (9, "http://z.org/a", '<meta http-equiv=refresh content="0; url=http://n.net/es/q">'), (10, "http://example.com", None)]
    rules = spark.createDataFrame(url_rules.RULES, url_rules.RULE_SCHEMA)
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(frame, rules).collect()}
    assert found == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        # 5 to 8 are aliases of a blocked page, but also of an allowed one.
        5: ("x.org", "/1", None, "allow"), 6: ("x.org", "/1/", None, "allow"), 7: ("y.org", "/", None, "allow"), 8: ("y.org", "", None, "allow"),
        9: ("z.org", "/a", None, "block"), 10: ("example.com", "", None, "allow")}
    assert url_rules.judge_urls(frame.limit(0), rules).count() == 0


# Made-up pages: one article each, between parts that do not belong to it.
PAGE = """<html><head><title>T</title><script>var p = "</p>";</script></head><body><nav><ul><li><a href=a>Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to serve you. Accept.</p></div>{open}<h1>Bridge &amp; river</h1>
<p>The council met   on Tuesday and agreed <b>to repair</b> the old bridge before winter.</p>
<p>Work will start in June and take about four months, the mayor said.<p>No tolls are planned.</p>{close}
<section class="comments"><p>I like this bridge a lot.</p></section><footer><p>All rights reserved.</p></footer></body></html>"""
ARTICLE = ("Bridge & river\nThe council met on Tuesday and agreed to repair the old bridge before winter.\n"
           "Work will start in June and take about four months, the mayor said.\nNo tolls are planned.")


def test_page_text_with_and_without_article_markup(spark):
    marked, plain = PAGE.format(open="<article>", close="</article>"), PAGE.format(open='<div class="text">', close="</div>")
    frame = spark.createDataFrame([(1, "u", marked), (2, None, plain), (3, "u", None), (4, "u", "")], "page_id bigint, url string, html string")
    model = html_content.train(frame)
    assert {r.page_id: r.text for r in html_content.extract_text(frame, model).collect()} == {1: ARTICLE, 2: ARTICLE, 3: "", 4: ""}
    assert html_content.extract_text(frame.limit(0), model).count() == 0


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    parents = np.array([-1, 0, 0, 1, 1, 2])
    model = html_content.TreeModel(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    unary = rng.normal(size=(6, 3))
    root = unary[0] + np.array(html_content.ROOT)
    totals = np.zeros((6, 3))
    for state in np.ndindex(*[3] * 6):
        weight = root[state[0]] + sum(unary[i, state[i]] + model.pair[state[parents[i]], state[i]] for i in range(1, 6))
        for i, label in enumerate(state):
            totals[i, label] += np.exp(weight)
    expected = totals[:, html_content.CONTENT] / totals.sum(1)
    assert np.allclose(model.marginals(parents, unary), expected)


def test_toxicity_learns_word_parts(spark):
    # Made-up insults: the held-out spellings share only parts with those in training.
    rng = random.Random(1)
    def row(i, insult):
        words = sentence(rng, 60).split()
        if insult:
            words[rng.randrange(60)] = insult
        return i, " ".join(words), int(bool(insult))
    known = [row(i, rng.choice(["grumblox", "grumbloxer", "zargflik", "zargfliks"]) if i % 2 else None) for i in range(240)]
    new = [row(i, rng.choice(["grumbloxy", "Zargfliking"]) if i % 2 else None) for i in range(240, 300)] + [(300, None, 0), (301, "", 0)]
    frame = spark.createDataFrame(known + new, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(frame.drop("toxic"), frame.filter("doc_id < 240").select("doc_id", "toxic"))
    found = {r.doc_id: r.predicted for r in toxicity.score(frame, model).filter("doc_id >= 240").collect()}
    assert np.mean([found[i] == label for i, _, label in new]) > 0.95
    nothing = toxicity.fit(frame, frame.select("doc_id", "toxic").limit(0))
    assert toxicity.score(frame, nothing).agg({"predicted": "max"}).first()[0] == 0
