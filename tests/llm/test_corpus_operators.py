"""Corpus operators on small made-up tables, odd rows included, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from blockweave.llm import fingerprints, html_text, jaccard, language_model, personal_data, pieces, quality, sharding, toxicity
from blockweave.llm.words import hashes
from conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, slot string, kept string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty texts, repeated rows and ids, a long text, and columns whose names clash with results."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("the of and river stone walks slowly under green light every morning".split()) for _ in range(n))
    long = prose(30_000)
    rows = [(1, None), (2, ""), (3, "  \n "), (None, "no id here"), (4, "one"), (4, "one"), (5, long), (6, long + " end"), (7, long), (7, "other text of one id")]
    rows += [(i, prose(rng.randint(1, 80))) for i in range(10, 60)]
    return spark.createDataFrame([(i, t, "en", "s", 0, "x", "x", "x") for i, t in rows], SCHEMA)


def _empty(docs):
    return docs.sparkSession.createDataFrame([], docs.schema)


def test_shards_hold_every_row_once_and_evenly(odd):
    rows = sharding.shuffled_shards(odd, 4, bucket_bytes=2000).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted((r.doc_id or 0, r.text or "") for r in odd.collect())
    by_shard = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard) and max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert sharding.shuffled_shards(_empty(odd)).count() == 0


def test_written_shards_read_back(odd, scratch):
    path = os.path.join(scratch, "shards")
    sharding.write_shards(odd, path, 4)
    assert odd.sparkSession.read.parquet(path).count() == odd.count()


def _repeats(text, n=8):
    words, covered = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
    places = {}
    for i in range(len(words) - n + 1):
        places.setdefault(tuple(words[i : i + n]), []).append(i)
    for found in places.values():
        if len(found) > 1:
            covered.update(j for i in found for j in range(i, i + n))
    return len(words), len(covered)


def test_quality_counts_match_brute_force(odd):
    extra = odd.sparkSession.createDataFrame([(100, "a b c d e f g h " * 3, "en", "s", 0, "", "", ""), (101, "x " * 9, "en", "s", 0, "", "", "")], SCHEMA)
    docs = odd.where("length(text) < 10000 OR text IS NULL").union(extra)
    for r in quality.judged(docs).select("text", "n_words", "n_repeat_words", "base_failed", "kept").collect():
        n, repeats = _repeats(r.text)
        assert (r.n_words, r.n_repeat_words) == (n, repeats) and r.base_failed == (n < 20 or 100 * repeats > 30 * n) and not (r.base_failed and r.kept)
    assert quality.judged(_empty(odd)).count() == 0


def test_quality_rules_follow_the_labels(spark):
    folder = data_dir("sf0.01")
    rows = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("n_words >= 100").collect()
    good, junk = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(junk) < 0.1


def test_clean_texts_of_any_language_are_kept(spark):
    # made-up languages: ten words are a third of each text, the others are rare
    rng = random.Random(7)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(6))
    def text(letters, common):
        return " ".join(rng.choice(common) if rng.random() < 0.35 else word(letters) for _ in range(300))
    rows = [(lang, text(letters, [letters[i : i + 2] for i in range(10)])) for lang, letters, n in (("en", "abcdefghijkl", 30), ("aa", "mnopqrstuvwx", 30), ("bb", "acegikmoqsuw", 1)) for _ in range(n)]
    rows.append(("aa", " ".join(word("mnopqrstuvwx") for _ in range(300))))
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in quality.judged(docs).where("NOT kept").collect()] == [len(rows) - 1]


@pytest.mark.parametrize("percent", [60, 85])
def test_linked_documents_match_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [None, "", "one", "One", "two words", "a b c d", "A b  c d"]
    for _ in range(25):
        words = [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 9)) for _ in range(rng.randint(4, 90))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.03 else "new" + str(rng.randint(0, 99)) for w in words]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    smallest = list(range(len(texts)))
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_documents(docs, 4, percent).collect()}
    assert found == {i: (len(sets[i]), smallest[i]) for i in range(len(texts))}


def test_groups_larger_than_a_task_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TASK_ENTRIES", 300)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 100, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in jaccard.linked_documents(docs).collect()} == {0}


def test_odd_rows_keep_their_place_in_the_join(odd):
    rows = jaccard.linked_documents(odd).collect()
    assert len(rows) == odd.count() and {r.component_id for r in rows if r.doc_id in (5, 6)} == {5}
    assert jaccard.linked_documents(_empty(odd)).count() == 0


def test_personal_data_matches_the_plain_patterns(spark):
    # made-up values, some malformed on purpose
    texts = ["a@b.c_d@e.f 1.2.3.4.5.6.7.8 000255.1.1.256", "+1 (487) 555-7209 +1 2", "é😀 a@b.co 4952 9359 0025 3052", "1 " * 5000, None, ""]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = personal_data.identified(docs).withColumn("masked", personal_data.masked(F.col("text"), F.col("spans"))).collect()
    for r in rows:
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, r.text or "")]
            if kind == "ip":
                expected = [s for s in expected if all(int(x) <= 255 for x in r.text[slice(*s)].split("."))]
            if kind == "phone":
                expected = [s for s in expected if 9 <= len(re.sub(r"\D", "", r.text[slice(*s)])) <= 15]
            assert [(s.start, s.end) for s in r.base if personal_data.KINDS[s.kind] == kind] == expected
    assert {r.doc_id: r.masked for r in rows}[1] == "[PHONE] +1 2"


def test_card_numbers_are_counted_and_listed_like_the_plain_pattern(spark, scratch):
    # made-up numbers, of which about one in ten passes the checksum
    rng = random.Random(8)
    number = lambda: "".join(rng.choice("0123456789") + rng.choice(["", "", " ", "-", "  "]) for _ in range(rng.randint(11, 21)))
    texts = {i: " and ".join([number() for _ in range(40)] + [f"x{i}@y.co"]) for i in range(10)} | {10: None, 11: ""}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in personal_data.document_personal_data(spark, scratch).collect():
        text, cards = texts[r.doc_id] or "", []
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = [int(d) for d in re.sub(r"\D", "", m[0])][::-1]
            if 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
                cards.append(f"card:{m.start()}:{m.end()}")
        emails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"x\d+@y\.co", text)]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (len(emails), 0, len(cards), 0)
        assert r.base_sha256 == hashlib.sha256(",".join(emails + cards).encode()).hexdigest()


def test_many_spans_are_masked_and_compared_like_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for i, n in enumerate([0, 1, 2, 3, 40, 700]):
        text = "".join(rng.choice("abé😀 ") for _ in range(4 * n + 5))
        spans = [(rng.randrange(4), a, min(len(text), a + rng.randint(1, 9))) for a in (rng.randrange(len(text)) for _ in range(n))]
        cuts = sorted(rng.sample(range(len(text)), 2 * (n // 2)))
        rows.append((i, text, spans, list(zip(cuts[::2], cuts[1::2], strict=True))))
    docs = spark.createDataFrame(rows, "i int, text string, spans array<struct<kind:int,start:int,end:int>>, found array<struct<start:int,end:int>>")
    results = docs.select("i", personal_data.masked(F.col("text"), F.col("spans")), personal_data.overlapped(F.col("found"), F.col("spans"))).collect()
    for i, masked, overlapped in results:
        _, text, spans, found = rows[i]
        out, at = "", 0
        for start, end, kind in sorted((a, b, k) for k, a, b in spans):
            if start >= at:
                out += text[at:start] + f"[{personal_data.KINDS[kind].upper()}]"
            at = max(at, end)
        assert masked == out + text[at:] and overlapped == [any(a < end and start < b for _, a, b in spans) for start, end in found]


def test_contexts_discover_values_that_no_format_proves(spark):
    # made-up phone numbers; the last lacks its country code
    texts = [f"reach me: call phone +1 555 010 {i:04}" for i in range(1000, 1030)] + ["reach me: call phone 555 010 9999"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    last = personal_data.identified(docs).where("doc_id = 30").first()
    assert not last.base and [(s.start, s.end) for s in last.spans] == [(21, 33)]


def test_values_at_the_start_or_next_to_others_are_discovered(spark):
    # made-up phone numbers; the last two texts lack the country codes
    texts = [t for i in range(1000, 1030) for t in (f"Phone: +1 555 010 {i}", f"call +1 555 011 {i} or +1 555 012 {i}")] + ["Phone: 555-0101", "call 555-0101 or 555-0102"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = personal_data.identified(docs).where("doc_id >= 60").orderBy("doc_id")
    assert [r.masked for r in rows.select(personal_data.masked(F.col("text"), F.col("spans")).alias("masked")).collect()] == ["Phone: [PHONE]", "call [PHONE] or [PHONE]"]


def test_patterns_are_trusted_along_a_chain_of_any_length(spark):
    # each context has 15 known values, 5 of the context before it and 5 new ones
    rows = [(f"context {k}", f"known {i}", 3, True) for k in range(6) for i in range(15 + 5 * (k == 0))]
    rows += [(f"context {k}", f"new {j} {i}", 3, False) for k in range(6) for j in (k - 1, k) if j >= 0 for i in range(5)]
    found = spark.createDataFrame(rows, "context string, value string, kind int, known boolean")
    assert personal_data.trusted_patterns(found).count() == 6


def test_edits_follow_the_next_document(odd):
    docs = odd.where("doc_id >= 10")
    rows = {r.doc_id: r for r in fingerprints.with_edits(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for i, text in texts.items():
        following = texts[i - 1 if i - 1 in texts else max(texts)]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and 0 <= rows[i].near_edited <= 1
    assert fingerprints.with_edits(odd).count() == odd.count() and fingerprints.with_edits(_empty(odd)).count() == 0


def test_fingerprints_tell_how_much_two_texts_share():
    rng = random.Random(2)
    text = lambda: "".join(rng.choice("abcdefgh ") for _ in range(6000))
    a, b = text(), text()
    one, same, half, other = fingerprints.anchors(pa.array([a, a, a[:3000] + b[:3000], b]))
    assert fingerprints.likeness(one, same) == 1 and 0.35 < fingerprints.likeness(one, half) < 0.65 and fingerprints.likeness(one, other) < 0.05


def test_anchors_are_all_closed_syncmers_of_a_text():
    rng, k, s = random.Random(4), fingerprints.K, fingerprints.S
    texts = ["".join(rng.choice("abcdefghé ") for _ in range(n)) for n in (0, 5, 22, 24, 300, 9000)]
    value = lambda part: int(hashes(np.frombuffer(part, np.uint8), np.array([0]), np.array([len(part)]))[0])
    for text, found in zip(texts, fingerprints.anchors(pa.array(texts)), strict=True):
        data, expected = text.encode(), {}
        for i in range(len(data) - k + 1):
            inner = [value(data[j : j + s]) for j in range(i, i + k - s + 1)]
            if min(inner) in (inner[0], inner[-1]):
                expected.setdefault(value(data[i : i + k]) >> 32)
        assert found.tolist() == (list(expected) or ([value(data) >> 32] if data else []))


def test_paths_gain_from_all_others_like_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        paths, steps = html_text.Paths(), {0: ()}
        for _ in range(rng.randint(1, 30)):
            above, tag = rng.choice(list(steps)), rng.choice("abc")
            steps[paths.below(above, tag)] = (*steps[above], tag)
        found = [(rng.choice(list(steps)), rng.choice("a,") * int(10 ** rng.uniform(0, 3))) for _ in range(20)]
        ratio = {}
        for path in {path for path, _ in found}:
            texts = [text for p, text in found if p == path]
            ratio[path] = len("".join(texts)) / len(texts) * (1 + "".join(texts).count(",") / len(texts)) ** 0.5

        def near(path, other):
            own, container = steps[path][:-1], steps[other][:-1]
            return len(os.path.commonprefix([own, container])) / len(container) if container else 1 if not own else 0.5

        expected = {p for p in ratio if max(r * near(p, o) ** 2 for o, r in [*ratio.items()] + [(p, ratio[p])]) >= html_text.THRESHOLD * max(ratio.values())}
        assert html_text.content_paths(found, paths) == expected | {p for p, r in ratio.items() if r >= html_text.THRESHOLD * max(ratio.values())}


def test_deep_pages_keep_their_text():
    assert html_text.main_text("<div>one, two. " * 20_000) == " ".join(["one, two."] * 20_000)


def test_page_text_is_the_article():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</li></ul></nav>"
            "<article><h1>Title &amp; more</h1><p>First, long paragraph.<p>Second <b>bold</b>  one.</article>"
            "<div class='comments'><p>A reader says, quite long, something.</p></div><form>Name</form><footer>End</footer></body></html>")
    assert html_text.main_text(page) == "Title & more First, long paragraph. Second bold one."
    assert [html_text.main_text(p) for p in (None, "", "plain", "<p>open <b", "<script>x")] == ["", "", "plain", "open <b", ""]


@pytest.mark.parametrize("wrapper", ["layout no-sidebar", "post comments-open", "page has-header"])
def test_an_article_stays_whatever_else_its_container_names(wrapper):
    page = (f"<body><div class='{wrapper}'><h1>Title</h1><p>First, long paragraph of the text.</p><p>Second one, also long.</p>"
            "<div class='share-links'><p>Send this, now.</p></div></div>"
            "<div id='comments'><p>A reader says, at far greater length than the article itself, that all of it is wrong, and why, and since when.</p></div></body>")
    assert html_text.main_text(page) == "Title First, long paragraph of the text. Second one, also long."


def test_a_form_around_the_whole_page_keeps_its_article():
    article = "<div><h1>Title</h1><p>First, long paragraph of the text.</p><p>Second one, also long.</p></div>"
    text = "Title First, long paragraph of the text. Second one, also long."
    assert html_text.main_text(f"<body><form id='aspnetForm'><nav>Menu</nav>{article}<button>Send</button></form></body>") == text
    assert html_text.main_text(f"<body>{article}<form><p>Your name, please.</p></form></body>") == text
    assert html_text.main_text("<body><form>Name <input> Password <input></form></body>") == ""


def test_toxicity_is_learnt_for_unseen_texts_and_misspellings(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [" ".join([word() for _ in range(60)] + ["zzqqxx"] * (i % 4 == 0)) for i in range(400)]
    model = toxicity.train(texts[:300], np.arange(300) % 4 == 0)
    scores = model.score(pa.array(texts[300:] + ["zzqqxxy abcde", "", None]))
    assert ((scores[:100] >= toxicity.THRESHOLD) == (np.arange(300, 400) % 4 == 0)).mean() > 0.95
    assert scores[100] >= toxicity.THRESHOLD and scores[101] == scores[102] < 1e-9


def test_toxicity_scores_take_little_memory_for_many_words():
    rng = np.random.default_rng(4)
    words = rng.integers(97, 123, (500_000, 8), np.uint8)
    words[:, 7] = 32
    texts = pa.array([part.tobytes().decode() for part in np.array_split(words, 400)])
    model = toxicity.Model(rng.normal(size=toxicity.N_BUCKETS).astype(np.float32), -1.0)
    one_by_one = np.concatenate([model.score(texts[i : i + 1]) for i in range(20)])
    tracemalloc.start()
    try:
        scores = model.score(texts)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(scores) == 400 and np.allclose(scores[:20], one_by_one)
    assert most < 150e6 and kept < 5e6


@pytest.mark.parametrize(("one_in", "n_frequent"), [(0, 1000), (5, 0), (1 << 22, 0), (1 << 22, 3), (1 << 22, 1000)])
def test_backoff_scores_match_brute_force(spark, one_in, n_frequent):
    rng = random.Random(2)
    texts = {1: "a b a b", 2: "a b c", 3: "c c", 4: "", 5: None} | {i: " ".join(rng.choices("abcdefgh", range(1, 9), k=i % 5)) for i in range(6, 150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    pairs = {i: list(zip(["<s>", *(t or "").split()], (t or "").split(), strict=False)) for i, t in texts.items()}
    single = {w: sum((t or "").split().count(w) for t in texts.values()) for w in "abcdefgh"}
    n_total, single["<s>"] = sum(single.values()), len(texts)
    for r in language_model.scored(docs, one_in, n_frequent).collect():
        logs = []
        for v, w in pairs[r.doc_id]:
            elsewhere = sum(p.count((v, w)) for i, p in pairs.items() if i != r.doc_id)
            logs.append(np.log(elsewhere / single[v] if elsewhere else 0.4 * single[w] / n_total))
        assert r.n_words == len(logs) and (r.score is None if not logs else r.score == pytest.approx(np.mean(logs)))


def test_encoding_and_decoding_give_the_text_back(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.decoded(pieces.encoded(odd, path), path).collect()
    assert sorted(r.text for r in rows) == sorted(r.text or "" for r in odd.collect())
    at_once = pieces.encoded(odd, path, read_back=True).collect()
    assert sorted(map(tuple, at_once), key=repr) == sorted(map(tuple, rows), key=repr)
    assert pieces.encoded(_empty(odd), path, read_back=True).collect() == []
