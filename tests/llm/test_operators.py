"""Corpus operators on small rows made up for the tests, against brute-force versions."""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import decontaminate, language_model, neighbours, packing, pages, pii, quality, repeats, simhash, token_counts
from tidemark.llm.components import components
from tidemark.llm.tokens import default_tokenizer, encoder

DOCS = "doc_id long, text string, lang string, part string, row long, score double"
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def prose(seed, words, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}é" for _ in range(words))


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", None, 1.0) for i, t in rows], DOCS)


ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (4, "one"), (5, prose(1, 3000)), (6, prose(1, 3000)), (7, "!!! ???")]


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings_match_brute_force(spark, length):
    times = length // 40
    base = prose(2, 60 * times)
    rows = [*ODD, (10, base), (11, "x" + base[30 * times : 200 * times] + "y"), (12, "ab" * 100 * times), (13, "z" * (length - 1)), (14, prose(3, 50) + base[: 60 * times])]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[s : s + length] for _, d in data for s in range(len(d) - length + 1))
    expected = []
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s : s + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((i, len(d), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs(spark, rows).repartition(3), length)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in got.collect()) == sorted(expected)
    assert repeats.remove_repeats(docs(spark, []), length).count() == 0


def test_contamination_finds_windows_and_short_items(spark):
    passage = prose(4, 14)
    items = spark.createDataFrame([(1, passage), (2, "Rare pair"), (3, None), (4, "word"), (1, passage)], "item_id long, text string")
    rows = [*ODD[:4], (10, f"before {passage.upper().replace('É', 'é')} after"), (11, "a RARE, pair; word"), (12, " ".join(passage.split()[:9]))]
    got = by_id(decontaminate.contamination(docs(spark, rows), items))
    assert (got[10].n_words, got[10].n_hit, got[10]["items"]) == (16, 14, ["1"])
    assert (got[11].n_hit, got[11]["items"]) == (3, ["2", "4"])
    assert not any(got[i].contaminated for i in (1, 2, 3, 4, 12)) and got[1].n_words == 0
    assert sorted(by_id(decontaminate.keep_clean(docs(spark, rows), items))) == [1, 2, 3, 4, 12]
    assert decontaminate.contamination(docs(spark, []), items).count() == 0
    assert not any(r.contaminated for r in decontaminate.contamination(docs(spark, rows), items.limit(0)).collect())


def test_proximity_works_in_either_order(spark):
    index = spark.createDataFrame([(1, 0, 7), (1, 3, 8), (1, 9, 8), (2, 5, 8), (2, 4, 7)], "doc_id long, position int, term long")
    got = decontaminate.proximity_matches(index, 7, 8, within=3).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 3), (2, 4, 5)]


def test_main_text_drops_boilerplate_and_site_templates(spark):
    shared = "<div><b>Read our</b> magazine</div>"
    page = lambda i: f"<html><head><title>t</title></head><body><nav>menu</nav>{shared}<div><p>Text &amp; <i>more</i> of {i}<p>line\n {i}</div><footer>f</footer>"
    rows = [(i, "https://a.example/x", page(i), "z") for i in range(6)]
    rows += [(10, "https://b.example/", page(10), "z"), (11, None, None, "z"), (12, "u", "<p>a<br>b<script>x='</p>'</script>", None), (13, "u", "", "")]
    rows += [(20, "https://c.example/", "<article><h1>T</h1><p>same</p></article><aside>no</aside>", "")] * 6
    got = by_id(pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")), "page_id")
    assert got[3].text == "Text & more of 3\nline 3" and got[3].n_chars == len(got[3].text)
    assert got[10].text.startswith("Read our magazine\n")
    assert (got[11].text, got[12].text, got[13].text, got[20].text) == ("", "a b", "", "T\nsame")


def page_texts(spark, pages_of_host):
    rows = [(i, f"https://{host}/{i}", html) for host, htmls in pages_of_host.items() for i, html in htmls]
    return {i: r.text for i, r in by_id(pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id").items()}


def test_names_of_elements_never_cost_the_article(spark):
    wrapped = lambda i: f'<form><div class="layout has-sidebar"><article class="post comments-open"><p>{prose(i, 20)}</p><p class="notice">Note {i}</p></article></div></form>'
    plain = lambda i: f'<div id="page-with-menu"><p>{prose(i, 20)}</p><div class="sidebar">Aside {i}</div></div>'
    got = page_texts(spark, {"a.example": [(i, wrapped(i)) for i in range(8)], "b.example": [(i, plain(i)) for i in range(10, 18)], "c.example": [(20, plain(20))]})
    assert all(got[i] == prose(i, 20) for i in (*range(8), *range(10, 18), 20))


def test_single_pages_lose_adverts_notices_and_comments(spark):
    # Adverts and comments here are made up for the test.
    beside = '<div class="cookie-banner"><p>We use cookies</p></div><div class="sidebar"><p>More to read</p></div>'
    inside = lambda i: f'<p>{prose(i, 20)}</p><div class="ad">Buy number {i}</div><section id="related-work"><h2 id="search">Search</h2><p>{prose(i + 50, 9)}</p></section>'
    comments = lambda i, tag: f'<div id="comments"><{tag} class="comment"><p>I liked part {i}</p></{tag}></div>'
    pages_of = {
        "a.example": [(1, f"{beside}<article>{inside(1)}{comments(1, 'div')}</article>")],
        "b.example": [(2, f"{beside}<article>{inside(2)}</article>{comments(2, 'article')}")],
        "c.example": [(3, f"{beside}<div class='page'>{inside(3)}{comments(3, 'div')}</div>")],
        # More is said in the comments than in the article, but the name is known from the other pages.
        "d.example": [(4, f"<article>{inside(4)}{comments(prose(90, 99), 'div')}</article>")],
        "e.example": [(5, '<div class="notice">All there is</div>')],
    }
    got = page_texts(spark, pages_of)
    assert all(got[i] == f"{prose(i, 20)}\nSearch\n{prose(i + 50, 9)}" for i in range(1, 5))
    assert got[5] == "All there is"


def test_templates_need_a_share_of_the_site(spark):
    table, menu = "<table><tr><td>Units</td></tr></table>", "<div><a href='/'>Home and a long list of links to all other parts of this site</a></div>"
    page = lambda i: f"{menu}<div><p>{prose(i, 20)}</p>{table if i < 6 else ''}</div>"
    copy = lambda i: f"<article><h1>Title {i}</h1><div><p>{prose(500, 20)}</p><ul><li>Point</li></ul></div></article>"
    sections = lambda i: f"<article><h1>Title {i}</h1>{''.join(f'<section>{prose(k, 5)}</section>' for k in range(600, 606))}</article>"
    got = page_texts(spark, {"a.example": [(i, page(i)) for i in range(80)], "b.example": [(i, copy(i)) for i in range(100, 106)], "c.example": [(i, sections(i)) for i in range(200, 206)]})
    assert all(got[i] == prose(i, 20) + ("\nUnits" if i < 6 else "") for i in range(80))
    assert all(got[i] == f"Title {i}\n{prose(500, 20)}\nPoint" for i in range(100, 106))
    assert all(got[i].count("\n") == 6 for i in range(200, 206))


def test_near_duplicates_match_all_pairs(spark):
    rows = [(i, prose(i, 40)) for i in range(20, 60)]
    rows += [(100 + i, " ".join(prose(7, 900).split()[: 900 - i])) for i in range(12)] + ODD
    got = simhash.near_duplicates(docs(spark, rows).repartition(3)).collect()
    prints = {i: simhash.fingerprint(t or "", 3) % (1 << 64) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == group
    kept = [r.doc_id for r in simhash.keep_one(docs(spark, rows)).collect()]
    assert sorted(kept) == sorted(set(group.values()))
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_fingerprints_two_bits_apart_share_a_key():
    draw = random.Random(9)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
        rows, keys = simhash.lookup_keys(np.array([a, b], "uint64").view("int64"))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 200 + i) for i in range(20)] + [(5, 5), (7, 6)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100} | {200 + i: 100 for i in range(20)}


def test_text_scores_match_plain_counts(spark):
    rows = [*ODD, *((i, prose(i, 30, 25)) for i in range(20, 50))]
    got = {(r.doc_id, r.n_tokens): r for r in language_model.score_texts(docs(spark, rows).repartition(3), backoff=10.0).collect()}
    split = [(i, [*(t or "").encode().lower().split(), b" "]) for i, t in rows]
    learned = [w for i, w in split if zlib.crc32(str(i).encode()) % 7 != 2]
    words, pairs = Counter(x for w in learned for x in w), Counter(p for w in learned for p in zip([b" ", *w], w))
    total, distinct = sum(words.values()), len(words)
    for i, w in split:
        row, chance = got[i, len(w)], [(words[x] + 1) / (total + distinct + 1) for x in w]
        arcs = [(pairs[p] + 10 * c) / (words[p[0]] + 10) for p, c in zip(zip([b" ", *w], w), chance)]
        assert math.isclose(row.base_score, sum(map(math.log10, chance)), rel_tol=1e-9)
        assert math.isclose(row.score, sum(map(math.log10, arcs)), rel_tol=1e-9)
        assert (row.n_known, row.train_tokens) == (sum(x in words for x in w), total)
    assert language_model.score_texts(docs(spark, [])).count() == 0


def test_quality_is_learned_and_holds_on_unseen_rows(spark):
    junk = lambda i: " ".join(f"{w}$$$" for w in prose(i, 50).split())
    rows = [(i, junk(i) if i % 3 == 0 else prose(i, 50)) for i in range(300)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None), (7777, 1)], "doc_id long, quality int")
    got = by_id(quality.score_quality(docs(spark, rows), labels))
    unseen = [i for i in range(300) if got[i].held_out]
    assert len(unseen) > 40 and all(got[i].predicted == int(i % 3 > 0) for i in unseen)
    assert 0 <= got[900].score == got[901].score <= 1
    assert by_id(quality.score_quality(docs(spark, ODD), labels.limit(0)))[4].predicted == 1
    assert quality.score_quality(docs(spark, []), labels).count() == 0


def test_identifiers_by_format_and_from_contexts(spark):
    # All identifiers here are made up for the test.
    known = "Mail é x.y@a-b.example.org, ip 10.0.0.255 not 10.0.0.256, card 4539 1488 0343 6467, call +1 (555) 010-9999."
    learned = [(20 + i, f"hello from member number 10.1.{i}.7 today") for i in range(4)] + [(30, "the member number QX-998877 left")]
    got = by_id(pii.find_identifiers(docs(spark, [*ODD[:4], (10, known), *learned, (31, "order QX-112233 left")])))
    assert [(s.kind, known[s.start : s.end]) for s in got[10].known] == [
        ("email", "x.y@a-b.example.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"),
    ]
    assert [s.value for s in got[30].learned] == ["QX-998877"] and got[31].learned == [] and got[1].known == []
    clean = by_id(pii.redact(docs(spark, [(10, known), *learned, (1, None)])))
    assert clean[10].text == "Mail é [email], ip [ip] not 10.0.0.256, card [card], call [phone]."
    assert clean[30].text == "the member number [identifier] left" and clean[1].text is None


def test_identifiers_with_long_prefixes_are_learned_and_redacted(spark):
    # All identifiers here are made up for the test.
    rows = [(i, f"hello from member number 10.1.{i}.7 today") for i in range(4)]
    tokens = ["customer_account_998877", f"{'long-' * 2000}998877-x"]
    rows += [(10 + i, f"the member number {t} left") for i, t in enumerate(tokens)]
    got = by_id(pii.find_identifiers(docs(spark, rows)))
    clean = by_id(pii.redact(docs(spark, rows)))
    for i, token in enumerate(tokens, 10):
        assert [s.value for s in got[i].learned] == [token] and clean[i].text == "the member number [identifier] left"


def test_long_words_before_identifiers_count_whole(spark):
    # All identifiers here are made up for the test.
    ends = "-account" * 20, "-account" * 1000
    rows = [(10 * n + i, f"see member{end} number 10.1.{i}.7 today") for n, end in enumerate(ends) for i in range(4)]
    rows += [(100 + n, f"12 member{end} number QX-99887{n} left") for n, end in enumerate(ends)]
    rows += [(200 + n, f"12 order{end} number QX-11223{n} left") for n, end in enumerate(ends)]
    got = by_id(pii.find_identifiers(docs(spark, rows)))
    assert all([s.value for s in got[100 + n].learned] == [f"QX-99887{n}"] and got[200 + n].learned == [] for n in range(2))


def test_missing_ids_stay_missing_and_long_ids_exact(spark):
    # Beside a null, pandas would hold this id as a float and lose its last digit.
    long_id = 2**53 + 1
    rows = docs(spark, [(None, "to a.b@c.example"), (None, None), (None, "to a.b@c.example"), (long_id, "one two three four")]).coalesce(1)
    items = spark.createDataFrame([(None, "three four")], "item_id long, text string")
    labels = spark.createDataFrame([(None, 1), (long_id, None)], "doc_id long, quality int")
    results = [
        repeats.remove_repeats(rows, 10),
        simhash.near_duplicates(rows),
        language_model.score_texts(rows),
        quality.score_quality(rows, labels),
        pii.find_identifiers(rows),
        pii.redact(rows),
    ]
    if "TOKENIZER_DIR" in os.environ:
        results += [token_counts.token_counts(rows, default_tokenizer()), packing.pack(rows, default_tokenizer())]
    for frame in results:
        assert Counter(r.doc_id for r in frame.collect()) == {None: 3, long_id: 1}
    html = rows.selectExpr("doc_id AS page_id", "text AS html", "text AS url").coalesce(1)
    assert Counter(r.page_id for r in pages.main_text(html).collect()) == {None: 3, long_id: 1}
    assert sorted(r.text or "" for r in decontaminate.keep_clean(rows, items).collect()) == ["", "to a.b@c.example", "to a.b@c.example"]
    assert sorted(r.text or "" for r in simhash.keep_one(rows).collect()) == ["", "one two three four", "to a.b@c.example"]


@needs_tokenizer
def test_token_counts_of_every_prefix(spark):
    draw, count = random.Random(5), token_counts.counter(default_tokenizer())
    length = lambda t: len(count.encoder.whole.encode(t, add_special_tokens=False).ids)
    texts = ["<|endoftext|> x", "a  <|endoftext|><|endoftext|>\n <|endof<|endoftext|>'re b <|endoftext|", *("".join(draw.choice(" \n\tab'sreé1.") for _ in range(25)) for _ in range(150))]
    for text in texts:
        assert count.table(text) == [length(text[:i]) for i in range(len(text) + 1)]
    got = token_counts.token_counts(docs(spark, [*ODD, *enumerate(texts, 100)]), default_tokenizer(), limit=10).collect()
    assert len(got) == len(ODD) + len(texts)
    for row in got:
        text = dict([*ODD, *enumerate(texts, 100)])[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), length(text), length(text) > 10)
        assert length(text[: row.cut_chars]) <= 10


@needs_tokenizer
def test_long_texts_with_special_tokens_are_counted_in_one_pass():
    count = token_counts.counter(default_tokenizer())
    length = lambda t: len(count.encoder.whole.encode(t, add_special_tokens=False).ids)
    text = f"{prose(8, 20000)} <|endoftext|>" * 3
    started = time.monotonic()
    total, chars = count.measure(text, 512)
    assert count.measure(text, total) == (total, len(text)) and time.monotonic() - started < 30
    assert total == length(text) and length(text[:chars]) <= 512 < length(text[: chars + 8])
    short = "a b  <|endoftext|> c<|endoftext|>\n\n<|endoftext|>d e"
    for limit in range(length(short) + 1):
        assert count.measure(short, limit)[1] == max(i for i in range(len(short) + 1) if length(short[:i]) <= limit)


@needs_tokenizer
def test_packing_round_trip(spark):
    rows, capacity = [*ODD, *((i, prose(i, i % 40)) for i in range(20, 220))], 64
    got = packing.pack(docs(spark, rows), default_tokenizer(), capacity, end_id=0).collect()
    ids = {i: [*encoder(default_tokenizer()).encode(t or ""), 0] for i, t in rows}
    sequences = {}
    for r in got:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(own) == r.length and zlib.crc32(own.tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in got) == sum(len(ids[i]) for i, _ in rows)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / capacity + 1
    assert packing.pack(docs(spark, []), default_tokenizer()).count() == 0


def test_neighbours_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    good = draw.normal(size=(3000, 16))
    rows = [(i, [float(x) for x in v], "q") for i, v in enumerate(good)]
    odd = [(5000, None, ""), (5100, [0.0] * 16, ""), (5200, [float("nan")] * 16, ""), (5300, [1.0, None], ""), (5400, [], "")]
    schema = "vec_id long, embedding array<double>, vector string"
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, schema)).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert math.isclose(r.score, math.dist(good[r.query_id], good[r.vec_id]), rel_tol=1e-12)
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, near in found.items():
        apart = np.linalg.norm(good - good[q], axis=1)
        apart[q] = np.inf
        hits += len(set(np.argsort(apart)[:10]) & set(near))
    assert sorted(found) == list(range(0, 3000, 100)) and hits >= 0.9 * 300
    few = neighbours.nearest_neighbours(spark.createDataFrame(rows[:4] + odd, schema)).collect()
    assert len(few) == 3 and neighbours.nearest_neighbours(spark.createDataFrame(odd, schema)).count() == 0


def test_neighbours_are_found_at_every_density(spark):
    draw = np.random.default_rng(3)
    good = np.concatenate([draw.normal(size=(1500, 16)) * spread + draw.normal(size=16) * 5 for spread in (0.05, 0.3, 1, 4)] + [np.ones((1500, 16))])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(good)]
    hits = Counter()
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=30).collect():
        apart = np.linalg.norm(good - good[r.query_id], axis=1)
        apart[r.query_id] = np.inf
        hits[r.query_id // 1500] += r.vec_id in np.argsort(apart, kind="stable")[:10]
    assert all(hits[group] >= 0.9 * 500 for group in range(4)) and hits[4] == 500
