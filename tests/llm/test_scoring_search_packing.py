"""Packing, top-k search, language-model scores, URL verdicts, page texts and licences."""

import math
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterline.llm import ppm
from quarterline.llm.html_blocks import blocks, extract_text, trained_labeller
from quarterline.llm.licenses import TEMPLATES, Matcher, scan_licenses
from quarterline.llm.packing import pack_documents, pack_vectors
from quarterline.llm.topk import top_k
from quarterline.llm.url_filter import ORDER, SMOOTHING, judge_urls


def test_every_id_lies_in_one_piece(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Plain words, it's 42.", "two  spaces\n\n and\tmore   x ", "", None, "größe 世界  <|endoftext|> x<|endoftext|>", "long text " * 3000, "a" * 5000, " " * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0)], "doc_id long, text string, length int")
    rows = pack_documents(docs, most_tokens=256).collect()
    ids = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) + len(ids[0])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert pack_documents(docs.limit(0)).count() == 0


def test_short_documents_leave_little_padding(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"))
    rows = pack_documents(docs).collect()
    used = sum(r.length for r in rows)
    assert used > 0.95 * 2048 * len({r.sequence_id for r in rows})


def test_long_documents_keep_a_limit_on_loss(spark):
    docs = spark.createDataFrame([(0, "long text " * 500), (1, "short"), (2, "")], "doc_id long, text string")
    rows = pack_documents(docs, most_tokens=256, most_loss_tokens=100).collect()
    loss, places = Counter(), {}
    for r in rows:
        loss[r.sequence_id] += r.length - (r.start == 0)
        places.setdefault(r.doc_id, []).extend(range(r.start, r.start + r.length))
    assert max(loss.values()) == 100
    assert all(sorted(places[r.doc_id]) == list(range(r.doc_tokens)) for r in rows)


def test_bins_keep_every_limit():
    rng = np.random.default_rng(2)
    demands, limits = np.stack([rng.integers(1, 200, 500), np.ones(500, int), rng.integers(0, 90, 500)], 1), np.array([400, 5, 100])
    bins, places = pack_vectors(demands, limits)
    for b in range(bins.max() + 1):
        assert (demands[bins == b].sum(0) <= limits).all() and sorted(places[bins == b]) == list(range((bins == b).sum()))
    with pytest.raises(ValueError):
        pack_vectors(np.array([[500, 1, 0]]), limits)


def test_top_k_equals_scoring_all_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(2).tolist(), 1) for i in range(600)] + [(700 + i, [0.5] * 8, 1) for i in range(9)]
    rows += [(800, None, 1), (801, [None] * 8, 1), (802, [float("nan")] * 8, 1), (850, [0.0] * 8, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = {}
    for r in top_k(frame, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ints = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    assert set(found) == {i for i in ints if i % 50 == 0}
    for q, got in found.items():
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        assert sorted(got) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert top_k(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_scores_and_the_unigram_baseline(spark):
    texts = {i: " ".join(f"tok{(i * j) % 13}" for j in range(1, 30)) for i in range(60)} | {60: None, 61: "", 62: "qzx ÿ unseen"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in ppm.score_documents(docs).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total = sum(counts.values())
    for i, r in rows.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
    assert rows[62].score / 12 < rows[1].score / len(texts[1])
    assert ppm.score_documents(docs.limit(0)).count() == 0


def plain_chance(texts: list[bytes], context: bytes, byte: int) -> float:
    """Prediction by partial matching with explicit sets of excluded bytes."""
    reach, excluded = 1.0, set()
    for length in range(ppm.ORDER, -1, -1):
        ending = context[len(context) - length:]
        after = Counter(t[i + length] for t in texts for i in range(ppm.ORDER - length, len(t) - length) if t[i:i + length] == ending)
        new = {b: n for b, n in after.items() if b not in excluded}
        if new:
            total = sum(new.values()) + len(new)
            if byte in new:
                return reach * new[byte] / total
            reach *= len(new) / total
        excluded |= set(new)
    return reach / (256 - len(excluded))


def test_byte_chances_equal_a_plain_model(spark):
    texts = ["abracadabra", "a cab, a bar", "", None, "abra\0ça"]
    counts = ppm.count_grams(spark.createDataFrame([(t, False) for t in texts], "text string, held_out boolean"))
    padded = [bytes(ppm.ORDER) + (t or "").encode() + b"\0" for t in texts]
    contexts = (b"racad", b"zzabr", b"\0\0\0\0\0", b"xyzxy")
    asked = spark.createDataFrame([(int.from_bytes(c + bytes([b]), "big"), 0, 0) for c in contexts for b in range(256)], counts.schema)
    found = {r.gram: r.chance for r in ppm.gram_chances(counts.union(asked).groupBy("gram").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))).collect()}
    for context in contexts:
        chances = 10 ** np.array([found[int.from_bytes(context + bytes([b]), "big")] for b in range(256)])
        assert abs(chances.sum() - 1) < 1e-9
        assert np.allclose(chances, [plain_chance(padded, context, b) for b in range(256)], rtol=1e-9)


def test_rare_grams_count_like_common_ones(spark, monkeypatch):
    texts = {i: " ".join(f"{(i * j) % 7}x{(i + j) % 11}" for j in range(6)) for i in range(25)} | {25: "", 26: None, 27: "new é"}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    padded = {i: bytes(ppm.ORDER) + (t or "").encode() + b"\0" for i, t in texts.items()}
    training = [t for i, t in padded.items() if i not in held]
    monkeypatch.setattr(ppm, "COMMON", 1 / 100)
    scores = {r.doc_id: r.score for r in ppm.score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert held and set(scores) == set(texts)
    for i, t in padded.items():
        assert math.isclose(scores[i], sum(math.log10(plain_chance(training, t[k - ppm.ORDER:k], t[k])) for k in range(ppm.ORDER, len(t))), rel_tol=1e-9)


def test_held_out_texts_cost_what_their_source_says(spark):
    """Words are chains of syllables that end after each one by chance, so the best possible score is known."""
    rng = np.random.default_rng(8)
    sizes = rng.geometric(0.25, (400, 80))
    docs = spark.createDataFrame([(i, " ".join("".join(rng.choice(["an", "er", "th"], n)) for n in row)) for i, row in enumerate(sizes)], "doc_id long, text string")
    best = (sizes * math.log10(0.75 / 3) + math.log10(0.25 / 0.75)).sum(1)
    rows = ppm.score_documents(docs).filter("held_out").collect()
    assert abs(sum(r.score for r in rows) / sum(best[r.doc_id] for r in rows) - 1) < 0.03


def test_rules_come_before_the_models(spark):
    urls = ["http://WWW.a.net/x", "https://m.example.net/en/1?q", "https://example.com/de", "https://example.com/de/2#t", "http://x.org/fr/1", "no url", None,
            "ftp://notexample.net", "http://good.example.com/en/1"] + [f"http://site{i}.example.com/en/{i}" for i in range(40)] + [f"http://casino-{i}.example.com/win/{i}" for i in range(8)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(9)] == [
        ("www.a.net", "/x", "net/", "block"), ("m.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de", None, "allow"),
        ("example.com", "/de/2", "example.com/de/", "block"), ("x.org", "/fr/1", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notexample.net", "", None, "allow"), ("good.example.com", "/en/1", None, "allow")]
    assert {r.verdict for i, r in rows.items() if i >= 49} == {"block"} and {r.verdict for i, r in rows.items() if 9 <= i < 49} == {"allow"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_listed_words_count_as_whole_parts_of_a_host(spark):
    urls = [f"http://downloads{i}.example.com/en/{i}" for i in range(40)] + [f"http://ads-track{i}.example.com/win/{i}" for i in range(8)] + [None]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["allow"] * 40 + ["block"] * 8 + ["allow"] and rows[48].score is None


def test_queries_and_fragments_are_read(spark):
    urls = [f"http://site{i}.example.com/en?page={i}" for i in range(40)] + [f"http://casino{i}.example.com/en?bonus=win" for i in range(8)]
    urls += ["http://site1.example.com/en?bonus=win", "http://site1.example.com/en#bonus=win", "http://site1.example.com/en?page=1"]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert max(rows[48].score, rows[49].score) < rows[50].score
    assert {(rows[i].host, rows[i].path) for i in (48, 49, 50)} == {("site1.example.com", "/en")}


def test_scores_come_from_the_other_half_of_the_urls(spark):
    urls = [f"site{i}.example.com/en/page-{'abcdefgh'[i % 8:]}" for i in range(30)] + [f"casino-{'xyz'[i % 3]}.example.com/win{i}" for i in range(12)]
    rows = spark.createDataFrame([(i, "http://" + u) for i, u in enumerate(urls)], "page_id long, url string")
    half = dict(rows.select("page_id", F.expr("pmod(xxhash64(substring(url, 8)), 2)")).collect())
    grams = {i: [t[k:k + ORDER + 1] for k in range(len(u))] for i, u in enumerate(urls) for t in ["/" * ORDER + "".join("0" if c.isdigit() else c for c in u)]}

    def chance(gram, rejected, unseen):
        seen = [g for i, gs in grams.items() if half[i] != unseen and (i >= 30) == rejected for g in gs]
        p = 1 / 31
        for order in range(ORDER + 1):
            ends = [g[ORDER - order:] for g in seen]
            p = (ends.count(gram[ORDER - order:]) + SMOOTHING * p) / (sum(e[:-1] == gram[ORDER - order:-1] for e in ends) + SMOOTHING)
        return p

    got = {r.page_id: r for r in judge_urls(rows).collect()}
    for i in (0, 7, 19, 30, 34, 41):
        ratios = [math.log(chance(g, False, half[i]) / chance(g, True, half[i])) for g in grams[i]]
        assert got[i].score == pytest.approx(sum(ratios) / len(ratios))
    assert {i for i, r in got.items() if r.verdict == "block"} == set(range(30, 42))


def test_hidden_elements_end_where_they_should():
    after = "<p>The article.</p>"
    for start in ("<svg viewBox='0 0 1 1'/>", "<svg/>", "<select><option>", "<svg>", "<title-bar>", "<title>x</title>", "<svg><text>x</text></svg>", "<select name=a><option>x</select>"):
        assert [b[1] for b in blocks(start + after)] == ["The article."], start
    for start in ("<script>", "<style>", "<title>"):
        assert blocks(start + after) == []
    assert blocks("<script src='x") == []


def test_page_texts(spark):
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a><li><a href='/b'>News</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies on this site.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n part.<br>More text here.<!-- x --><p>Second one, that ends.</article>"
            "<div class='comments'><p>I liked this a lot, thanks for it.</p></div><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav><a>only</a></nav>" * 3000, "x")], "page_id long, html string, text string")
    texts = {r.page_id: r.html for r in extract_text(pages, trained_labeller()).collect()}
    assert texts == {1: "A & B First bold part. More text here. Second one, that ends.", 2: "", 3: "", 4: ""}
    assert [b[1] for b in blocks("a<p>b<i>c</i></p>d")] == ["a", "bc", "d"]
    assert extract_text(pages.limit(0), trained_labeller(20)).count() == 0


def test_articles_without_telling_names(spark):
    """Made-up pages whose menus, articles and footers differ by text and links alone."""
    article = "<h1>How bread rises</h1><p>Yeast eats sugar and makes gas.</p><p>The dough then grows in a warm place.</p><ul><li>flour</li><li>water</li></ul>"
    text = "How bread rises Yeast eats sugar and makes gas. The dough then grows in a warm place. flour water"
    menu = "<li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li>"
    pages = {f"<div class='top'>{menu}</div><div class='col'>{article}</div><div class='footer'>&copy; 2020 Baker</div>": text,
             f"<table><tr><td>{menu}</td><td>{article}</td></tr></table>": text, article: text,
             "Some words without any tags. More of them.": "Some words without any tags. More of them.", "two words": "two words"}
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    assert {r.page_id: r.html for r in extract_text(rows).collect()} == dict(enumerate(pages.values()))


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "The MIT License (MIT)\n\nCopyright"), (2, "a/b/x.c", "code"), (3, "a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
             (4, "a/b/c/y.c", "int x;\nThis work is licensed under the GNU General Public License, version 3."), (5, "a/b/c/z.c", None), (6, "q/r.c", ""), (7, None, "text"), (8, "a/w.c", "a license to kill")]
    frame = spark.createDataFrame([(*f, "x") for f in files], "doc_id long, path string, text string, license string")
    found = {r.doc_id: (r.license, r.origin) for r in scan_licenses(frame).collect()}
    assert found == {1: ("MIT", "own"), 2: ("Apache-2.0", "inherited"), 3: ("Apache-2.0", "own"), 4: ("GPL-3.0", "own"), 5: ("Apache-2.0", "inherited"),
                     6: (None, None), 7: (None, None), 8: ("MIT", "inherited")}
    assert scan_licenses(frame.limit(0)).count() == 0


def test_notices_within_long_lines_and_over_several(spark):
    other = " ".join(f"name{i}" for i in range(60))
    wrapped = "# Licensed under\n# the Apache\n# License,\n# Version 2.0.\n"
    texts = [f"{other} Released under the MIT License. {other}", f"{other}\n{wrapped}{other}", f"{other} released under a new name {other}", wrapped]
    frame = spark.createDataFrame([(i, f"{i}.js", t) for i, t in enumerate(texts)], "doc_id long, path string, text string")
    assert {r.doc_id: r.license for r in scan_licenses(frame).collect()} == {0: "MIT", 1: "Apache-2.0", 2: None, 3: "Apache-2.0"}


def test_standard_headers_and_licence_texts(spark):
    """Headers as they stand in source files, wrapped and marked as comments."""
    gnu = ("# This {} is free software{} you can redistribute it and/or\n# modify it under the terms of the GNU {}\n# as published by the Free Software "
           "Foundation{} either\n# version {} of the License, or (at your option) any later version.\n#\n# This program is distributed in the hope that it will "
           "be useful,\n# but WITHOUT ANY WARRANTY.\nimport os\n")
    texts = {"GPL-3.0": gnu.format("program", ":", "General Public License", ",", 3), "GPL-2.0": gnu.format("program", ";", "General Public License", ";", 2),
             "LGPL-3.0": gnu.format("library", ":", "Lesser General Public License", ",", 3),
             "LGPL-2.1": gnu.format("library", ";", "Lesser General Public License", ";", 2.1),
             "AGPL-3.0": gnu.format("program", ":", "Affero General Public License", ",", 3)}
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC", "Apache-2.0"):
        whole = max(TEMPLATES[name], key=len).split()
        texts[name] = "Copyright 2020 Ada\n" + "\n".join(" ".join(whole[i:i + 9]) for i in range(0, len(whole), 9))
    prose = [" ".join(f"of the name{i * k}" for k in range(40)) for i in range(30)]
    rows = spark.createDataFrame([(n, f"{n}.c", t) for n, t in [*texts.items(), *((str(i), p) for i, p in enumerate(prose))]], "doc_id string, path string, text string")
    found = {r.doc_id: r.license for r in scan_licenses(rows).collect()}
    assert {n: found[n] for n in texts} == {n: n for n in texts}
    assert {found[str(i)] for i in range(30)} == {None}


def test_no_passage_is_closer_than_its_words_allow():
    matcher = Matcher(TEMPLATES, {"the": 90, "license": 9, "software": 20}, 100)
    draw = np.random.default_rng(5)
    vocabulary = [*matcher.number, "strange"]
    for n in (1, 3, 10, 60):
        words = list(draw.choice(vocabulary, n))
        highest = matcher.reach(np.array([matcher.number.get(w, 0) for w in words])).max()
        assert matcher.best(" ".join(words))[0] <= highest
