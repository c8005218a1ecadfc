"""Corpus operators on small made-up rows, against brute force or an exact round trip.

Every operator also gets null, empty and very long texts, repeated rows, an empty
table and columns whose names clash with its own.
"""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from parcelspark.llm import bpe, decontaminate, host_trust, line_dedup, main_text, near_duplicates, quality, surrogates, token_shards, warc

RNG = np.random.default_rng(5)
WORDS = ["alpha", "Beta", "gamma", "délta", "epsilon", "zeta", "eta", "theta", "iota", "kappa", "été", "x1"]


def words(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


BOILER = "This line stands at the top of very many documents."
PASSAGE = words(14)
BASE = " ".join(f"w{i}" for i in range(80))
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    words(70),
    words(30_000),
    *[f"{BOILER}\n{words(60)}" for _ in range(6)],
    *[f"{words(20)}, {PASSAGE.upper()}. {words(9)}" for _ in range(2)],
    BASE,
    BASE,
    BASE.replace("w40 ", "other "),
    BASE.replace("w3 ", "new "),
    "same words again " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k", "r") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "k", "r")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, keep_lines string, row string")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(bpe.vocabulary_path())


def texts_of(df, *columns):
    return [tuple(r) for r in df.select("doc_id", *columns).orderBy("doc_id").collect()]


def test_encoding_equals_the_definition_and_round_trips(docs, vocabulary):
    ranks = bpe.parse_ranks(vocabulary)
    known = tiktoken.Encoding("test", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks)
    for text in ["a" * 3000, "-=" * 900, "日本語 🤷‍♀️ ÃÂÃÂ", "<|endoftext|>", *("".join(RNG.choice(list("abdeinorst é-01"), 30)) for _ in range(2000))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.encode_ordinary(text)
    got = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)
    assert {(i, t or "") for i, t in texts_of(docs, "text")} == set(texts_of(got, "decoded"))
    assert got.count() == docs.count() and bpe.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_decoding_holds_back_divided_characters():
    tokens = {0: b"\xe2\x82", 1: b"\xac", 2: b"a"}
    assert list(bpe.decode_stream([[2, 0], [1], [0]], tokens)) == ["a", "€", "", "�"]


def test_contamination_equals_brute_force(spark, docs):
    items = spark.createDataFrame([("p", PASSAGE), ("short", "Zeta, x1 ÉTÉ"), ("none", "..."), (None, PASSAGE), ("null", None)], "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows = defaultdict(set)
    for item, text in items.collect():
        w = word.findall((text or "").translate(low))
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    want = set()
    for doc_id, text in texts_of(docs, "text"):
        w = word.findall((text or "").translate(low))
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])] - {None}
        want.add((doc_id, len(w), len(hit), tuple(sorted(found))))
    got = decontaminate.find_contamination(docs, items)
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()} == want
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got.collect())
    assert got.count() == docs.count()
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_repeated_lines_stay_only_in_the_last_document(docs):
    got = dict(texts_of(line_dedup.drop_repeated_lines(docs), "text"))
    assert [i for i, t in got.items() if BOILER in (t or "")] == [11]
    assert all(got[i] == (t if BOILER not in (t or "") or i == 11 else t.split("\n", 1)[1]) for i, t in enumerate(TEXTS))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_keep_bitmaps_hold_any_number_of_lines(spark):
    keep = [bool(x) for x in RNG.integers(0, 2, 200)]
    df = spark.createDataFrame([(keep, "\n".join(map(str, range(200))))], "keep array<boolean>, text string")
    (text,) = df.select(line_dedup.kept_text(F.col("text"), line_dedup.pack_bits(F.col("keep")))).first()
    assert text == "\n".join(str(i) for i in range(200) if keep[i])


def test_quality_figures_and_verdicts(docs):
    got = {r.doc_id: r for r in quality.measure_quality(docs).select("doc_id", "quality.*").collect()}
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        n = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j in range(len(w) - 2) if n[tuple(w[j : j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    kept = {i for (i,) in texts_of(quality.keep_good(docs))}
    assert kept == {i for i, r in got.items() if r.kept} and {4, 14} <= kept


def test_near_duplicates_are_one_group(docs):
    groups = dict(texts_of(near_duplicates.group_near_duplicates(docs), "component_id"))
    assert {i for i, c in groups.items() if c == 14} == {14, 15, 16, 17}
    assert all(groups[i] == i for i in range(14))
    assert [i for (i,) in texts_of(near_duplicates.drop_near_duplicates(docs))] == [i for i in range(len(TEXTS)) if i not in (15, 16, 17)]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_shards_hold_every_document_once_in_a_random_order(docs, vocabulary, tmp_path):
    for n in (1, 2, 5, 64, 1000):
        assert sorted(token_shards.permute(np.arange(n), n, 3)) == list(range(n))
    path = str(tmp_path / "docs")
    docs.write.parquet(path)
    places = token_shards.write_shards(docs.sparkSession.read.parquet(path), str(tmp_path / "shards"), vocabulary, record_tokens=64, shards=3).collect()
    assert sorted(r.slot for r in places) == list(range(docs.count()))
    tokens = {i: t for t, i in bpe.parse_ranks(vocabulary).items()}
    for r in places:
        record = r["at"] // 64  # reading starts at the document's first record
        ids = np.concatenate(list(token_shards.read_records(str(tmp_path / "shards"), r.file, record, 64)))
        start = r["at"] - record * 64
        assert "".join(bpe.decode_stream([ids[start : start + r.n_tokens - 1].tolist()], tokens)) == (TEXTS[r.doc_id] or "")


def test_surrogates_keep_form_distinctness_and_coreference(spark):
    # Made-up people and numbers.
    text = "Mr. John Smith (jo.smith@corp.test, +1 (017) 555-7713) and Mary Smith at 10.1.2.3; card 4785 3805 9239 1139."
    df = spark.createDataFrame([(1, text, 0), (2, "Write to Mary Smith.", 0), (3, None, 0), (4, "Nothing here.", 0)], "doc_id int, text string, n_entities int")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(df, b"key").collect()}
    assert got[3] is None and got[4] == "Nothing here."
    for _, value in surrogates.find_entities(text):
        assert value not in got[1]
    new = re.fullmatch(r"Mr\. (\w+) (\w+) \((\S+@\S+), \+1 \(\d{3}\) \d{3}-\d{4}\) and (\w+) (\w+) at [\d.]+; card \d{4} \d{4} \d{4} \d{4}\.", got[1])
    assert new[1] in surrogates.MALE and new[4] in surrogates.FEMALE and new[2] == new[5]
    assert got[2] == f"Write to {new[4]} {new[5]}."
    assert len({surrogates.permute_text(f"{i:03d}", b"key", "") for i in range(1000)}) == 1000
    assert surrogates.find_collisions(df, b"key").count() == 0


def test_names_are_found_by_wider_evidence():
    # Made-up people.
    text = "Olga Petrova met Mr. John Smith. Smith said that Зоя Петрова and Ελένη Παππά left. The house stood. Анна пошла домой."
    found = [value for _, value in surrogates.find_entities(text)]
    assert found == ["Olga Petrova", "Mr. John Smith", "Smith", "Зоя Петрова", "Ελένη Παππά"]


PAGE = "<html><head><title>t</title></head><body><nav><a href='/'>Menu</a></nav>{}<div class='ad'>Buy</div><footer>&copy;</footer></body></html>"


@pytest.fixture(scope="module")
def pages(spark):
    html = [
        None,
        "",
        PAGE.format("<article><h1>A &amp; B</h1><p>One\n two<br>three<p><b>Four</b><div class='comments'><p>Nice!</p></div></article>"),
        *[PAGE.format(f"<div>Share this page</div><div>Text number {i}</div>") for i in range(4)],
        PAGE.format("<script>var t='</p>'</script><p>same</p>"),
        PAGE.format("<script>var t='</p>'</script><p>same</p>"),
    ]
    rows = [(i, f"http://Site.example.org/en/{i}?q", h, "x") for i, h in enumerate(html)]
    return spark.createDataFrame([*rows, (9, None, "<p>no url", "x"), rows[8]], "page_id bigint, url string, html string, template string")


def test_main_text_leaves_template_and_surroundings_out(pages):
    got = main_text.extract_main_text(pages)
    text = {r.page_id: r.main_text for r in got.collect()}
    assert [text[i] for i in (0, 1, 2, 7, 9)] == ["", "", "A & B\nOne two three\nFour", "same", "no url"]
    assert all(f"Text number {i}" in text[i + 3] and "Menu" not in text[i + 3] for i in range(4))
    assert got.count() == pages.count()


def test_templates_are_collected_from_common_tokens_only(pages, monkeypatch):
    tables = {}
    monkeypatch.setattr(main_text, "written", lambda df, name: tables.setdefault(name, df))
    (template,) = main_text.deduce_templates(pages.filter("page_id between 3 and 6")).collect()
    assert template.template
    assert tables["page-tokens"].filter("pages = 1").count() == 0


def test_copies_of_a_page_are_no_template(spark):
    copy, other = "<p>First part<p>Second part<p>{}", "<p>Other text {}"
    # Copies under several urls, and captures of one url with another last line each.
    rows = [(f"http://a.test/{i}", copy.format("End")) for i in range(4)] + [(f"http://a.test/x{i}", other.format(i)) for i in range(3)]
    rows += [("http://b.test/", copy.format(i)) for i in range(4)] + [(f"http://b.test/{i}", other.format(i)) for i in range(3)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "url string, html string")).select("main_text").collect()
    assert sum(r.main_text.startswith("First part\nSecond part\n") for r in got) == 8


@pytest.mark.parametrize(
    "html",
    [
        "<body class='right-sidebar'><article>{}</article></body>",
        "<form action='/'><article>{}</article><select><option>No</select></form>",
        "<form action='/'>{}<label>No</label><button>No</button></form>",
        "<div class='sidebar'><article>{}</article></div>",
        "<main class='sidebar'>{}<div class='share-buttons'>No</div></main>",
        "<article>{}</article><div id='comments'><article>No</article></div>",
    ],
)
def test_labels_and_forms_do_not_hide_an_article(html):
    text = "<h2 id='related'>One</h2><section id='search-methods'>Two <a class='social' href='/'>No</a></section><p class='related-work'>Three"
    blocks = list(main_text.text_blocks(html.format(text)))
    kept = main_text.article_blocks(blocks) or [t for t, _, other in blocks if other == main_text.KEPT]
    assert kept == ["One", "Two", "Three"]


def test_archives_give_back_every_page(spark, pages, tmp_path):
    folder = str(tmp_path / "warc")
    directory = warc.build_index(warc.write_archives(pages, folder), folder)
    got = {r.page_id: r for r in warc.fetch(pages, directory, folder).collect()}
    html = {r.page_id: r.html or "" for r in pages.collect()}
    assert {i: r.payload.decode() for i, r in got.items() if r.record_type == "response"} == {i: html[i] for i in html if i not in (1, 8)}
    assert (got[1].refers_to, got[8].refers_to, got[8].payload_bytes) == (0, 7, len(html[8].encode()))
    missing = spark.createDataFrame([(77, "http://no.where/")], "page_id bigint, url string")
    assert warc.fetch(missing, directory, folder).count() == 0


def test_look_ups_find_captures_in_all_blocks(spark, tmp_path):
    rows = [(i, "http://a.test/", "x") for i in range(700)] + [(5000, "http://b.test/", "y")] * 2500 + [(i, "http://c.test/", "z") for i in range(700)]
    pages, folder = spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "warc")
    directory = warc.build_index(warc.write_archives(pages, folder), folder)
    got = warc.fetch(pages, directory, folder).groupBy("page_id").count().collect()
    assert {r.page_id: r["count"] for r in got} == Counter(i for i, _, _ in rows)


def test_rules_decide_and_standing_spreads_over_links(spark):
    rules = [("allow", "good.test/"), ("block", "bad.test/"), ("block", "good.test/x/")]
    rows = [
        (1, "http://good.test/a", "<a href='http://friend.test/'>"),
        (2, "http://sub.good.test/x/1?y", ""),
        (3, "https://BAD.test/", None),
        (4, "http://friend.test/b", ""),
        (5, "http://spam.test/", '<a href="//bad.test/z">'),
        (6, None, None),
        (7, "no scheme", ""),
        (7, "no scheme", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = host_trust.judge_urls(pages, rules=rules).select("page_id", "url_verdict.*").collect()
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(rows)
    assert verdicts[2] == ("sub.good.test", "/x/1", "good.test/x/", "block")
    assert [verdicts[i][3] for i in (1, 3, 4, 5, 6)] == ["allow", "block", "allow", "block", "allow"]
    assert verdicts[6][:3] == verdicts[7][:3] == ("", "", None)


def test_standing_reaches_far_hosts_and_settles(spark):
    rules = [("block", "h0.test/")]
    links = [(i, f"http://h{i}.test/", f"<a href='http://h{i - 1}.test/'>") for i in range(1, 21)]
    pages = spark.createDataFrame([(0, "http://h0.test/", ""), *links], "page_id int, url string, html string")
    got = host_trust.judge_urls(pages, rules=rules).select("url_verdict.verdict").distinct().collect()
    assert [r.verdict for r in got] == ["block"]
    # Two hosts that link to each other: the ranks are 1 / (1 + damping) and the rest.
    both = spark.createDataFrame([("x", "a", "b", 1), ("x", "b", "a", 3)], "side string, src string, dst string, n int")
    seeds = spark.createDataFrame([("x", "a", 1.0)], "side string, host string, rank double")
    ranks = {r.host: r["rank"] for r in host_trust.spread(both, seeds).collect()}
    assert ranks == pytest.approx({"a": 1 / 1.85, "b": 0.85 / 1.85}, abs=1e-4)


def test_pipeline_keeps_clean_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = corpus_pipeline.run(spark, tables)
    assert "token_ids" in got.columns and 0 < got.count() < spark.read.parquet(f"{tables}/documents.parquet").count()


@pytest.mark.parametrize("text", [
    "10.25", "2019-2020", "2024-01-05", "05.01.2024", "5/1/24", "1.234.567", "12345678", "1999 2001", "3.14159265", "2024/12/31",
])
def test_plain_numbers_are_no_phone_numbers(text):
    assert surrogates.find_entities(f"In {text} there were {text}.") == []


@pytest.mark.parametrize("text", ["+1 (555) 010-0199", "555-010-0199", "(555) 010 0199", "030 555 01 99", "+49 30 5550199"])
def test_phone_numbers_are_found(text):
    # Numbers made up for the test.
    assert surrogates.find_entities(f"Call {text} today.") == [("phone", text)]
