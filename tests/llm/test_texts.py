"""Operators on single texts against plain Python versions. All texts are made up for the tests."""

import os
import random
import re

import sentencepiece
from pyspark.sql import functions as F

from crease.llm import key_filter
from crease.llm.benchmark_overlap import contained_items
from crease.llm.language import language, learn_languages
from crease.llm.main_text import extract, main_text
from crease.llm.personal_data import BASE_KINDS, personal_data, without_personal_data
from crease.llm.pieces import decoded, encoded, encoded_and_decoded, load


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m)]


def test_personal_data_finds_all_plain_spans(spark):
    r = random.Random(4)
    parts = ["a.b@c.de", "@", ".", "-", " ", "x", "+", "1", "25", "255", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111",
             "+49 (30) 1234-5678", "é", "😀", "\n", "(", "5500-0000-0000-0004", "007", "%"]
    texts = [None, "", "a" * 50_000, "1" * 50_000 + " 1" * 5_000] + [
        "".join(r.choice(parts) for _ in range(r.randint(1, 14))) for _ in range(3000)
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", personal_data(F.col("text")).alias("s"))
    for row in rows.collect():
        found = [(s.kind, s.start, s.end) for s in row.s if s.kind in BASE_KINDS]
        assert found == _plain_spans(texts[row.id]), texts[row.id]


def test_personal_data_checks_accounts_and_context_and_masks(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "call (555) 123-4567", "n (555) 123-4567",
             "mail é😀 x@y.de now", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = [r[0] for r in df.orderBy("id").select(without_personal_data(F.col("text"))).collect()]
    assert got == ["IBAN [iban].", texts[1], "call [national_phone]", texts[3], "mail é😀 [email] now", None]


def test_personal_data_finds_all_of_a_list_and_accounts_before_capitals(spark):
    numbers = ["123-45-6789"] * 7
    texts = ["call 555-123-4567 or 555-765-4321", "SSN " + ", ".join(numbers), "ES91 2100 0418 4502 0005 1332 BIC CAIX",
             "DE89370400440532013000 GB29 NWBK 6016 1331 9268 19 NOW", "call me" + " later" * 8 + " 555-123-4567"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = [r[0] for r in df.orderBy("id").select(without_personal_data(F.col("text"))).collect()]
    assert got == ["call [national_phone] or [national_phone]", "SSN " + ", ".join(["[social_security]"] * 7), "[iban] BIC CAIX",
                   "[iban] [iban] NOW", texts[4]]


def test_main_text_keeps_the_article_only(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style><script>var a='<p>no</p>';</script></head><body><nav><p>Menu</p></nav>"
        "<header>Top</header><div class='cookie'>We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n  line"
        "<p>Second &#233;<br>line</p><div class=\"ad\">Buy</div><p>Third</p></article><div id='comments'><p>Nice!</p></div>"
        "<aside>More</aside><footer>End</footer></body></html>"
    )
    assert extract(page).split("\n")[0] == "A & B"
    assert extract(page).replace("\n", " ") == "A & B First bold line Second é line Third"
    odd = [None, "", "<", "<p", "plain", "<!-- open", "<article>" * 500, "<nav>never closed <p>x"]
    df = spark.createDataFrame([(t,) for t in odd], "html string").select(main_text(F.col("html")))
    assert [r[0] for r in df.collect()] == [extract(t) for t in odd]
    assert extract("plain") == "plain" and extract(None) == ""


def test_main_text_keeps_articles_in_blocks_with_furniture_words():
    article = "<h1>Title</h1><h2 id='related-work'>Related work</h2><p>Long text of the article.</p>"
    whole = "Title\nRelated work\nLong text of the article."
    for start, end in (
        ("<div class='content has-sidebar'>", "</div>"), ("<main class='with-sidebar'>", "</main>"), ("<main class='sidebar'>", "</main>"),
        ("<div class='social'><article>", "</article></div>"), ("<form id='page'><div>", "</div></form>"),
        ("<p class='ad'>Buy<div>", "</div>"), ("<ul><li class='share'>Send</ul><article>", "</article>"),
        ("<div><nav>Menu</div><article><header>", "</header></article>"), ("<div class='share-buttons'>Send</div><div>", "</div>"),
    ):
        assert extract(f"<body>{start}{article}{end}<footer>End</footer></body>") == whole, start
    assert extract("<article><ul><li>One<li class='share'>Send<li>Two</ul><p>Three</article>") == "One\nTwo\nThree"
    comments = "<div id='comments'><article><h1>Re</h1>" + "I liked it. " * 20 + "</article></div>"
    assert extract(f"<div>{article}</div>{comments}") == whole


def test_main_text_keeps_short_sections_of_pages_without_article():
    gap = "\n  </div>\n  </div>\n  <div>\n  <div>\n  "
    menu = "<ul><li><a href='/a'>Home</a></li>\n<li><a href='/b'>News</a></li></ul>"
    sections = ["Short start.", "A long section. " * 30, "Short <a href='/c'>middle</a>.", "Another long section. " * 30, "Short end."]
    page = f"<body><div><div>{menu}{gap}{gap.join(f'<p>{s}</p>' for s in sections)}{gap}{menu}</div></div></body>"
    assert extract(page).split("\n") == [re.sub("<[^>]*>", "", s).strip() for s in sections]
    assert extract(f"<p>{sections[1]}</p><p>See also</p>{menu}").endswith("See also\nHome\nNews")
    assert extract(menu) == "Home\nNews"


def test_pieces_equal_the_library_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(2)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "the", "in", "g", "er", "1", "²", "<s>", "<0x41>", "漢", "😀", "\x00", "ing"]
    texts = ["", "ab" * 2000 + "ing" * 1000, " " * 700] + ["".join(r.choice(parts) for _ in range(r.randint(0, 14))) for _ in range(1500)]
    assert [i.tolist() for i in load(path).encode([t.encode() for t in texts])] == library.encode(texts, num_threads=1)
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "id long, text string")
    ids = df.select("id", encoded(F.col("text"), path).alias("ids"))
    for row in ids.select("id", decoded(F.col("ids"), path).alias("text")).collect():
        assert row.text == ([*texts, ""])[row.id]
    both = df.select("id", encoded_and_decoded(F.col("text"), path).alias("found")).select("id", "found.ids", "found.text")
    assert both.select("id", "ids").exceptAll(ids).count() == 0
    assert all(row.text == ([*texts, ""])[row.id] for row in both.collect())


def _made_up_language(letters, seed, n):
    r = random.Random(seed)
    words = ["".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(60)]
    return [" ".join(r.choice(words) for _ in range(r.randint(5, 40))) for _ in range(n)]


def test_language_is_right_on_texts_held_out(spark):
    rows = [(i, t, lang) for lang, letters in (("xa", "abcdeo"), ("xb", "ioklmn"), ("xc", "éüprst"))
            for i, t in enumerate(_made_up_language(letters, lang, 120))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(df.where("doc_id % 4 <> 2"))
    held = df.where("doc_id % 4 = 2").select("lang", language(F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.lang and r.p.accepted for r in held) >= 0.95 * len(held)
    two = learn_languages(df.where("lang <> 'xc'"))
    unlearned = [(t,) for t in _made_up_language("aciklt", "xd", 60)]
    others = df.where("lang = 'xc'").select("text").union(spark.createDataFrame(unlearned, "text string"))
    assert others.where(language(F.col("text"), two)["accepted"]).count() <= 0.05 * others.count()
    silent = spark.createDataFrame([(None,), ("",), ("12 $",)], "text string").select(language(F.col("text"), model).alias("p"))
    assert {tuple(r.p) for r in silent.collect()} == {("und", 0.0, False)}
    assert learn_languages(df.limit(0)) is None
    assert not df.limit(1).select(language(F.col("text"), None).alias("p")).first().p.accepted


def test_benchmark_items_are_found_by_exact_containment(spark):
    r = random.Random(8)
    word = lambda: r.choice("abcdefghijklmnopqrstuvwxyz") + r.choice("abcdefghij")
    items = [[word() for _ in range(r.randint(1, 60))] for _ in range(80)]
    docs = []
    for i in range(150):
        own = [word() for _ in range(r.randint(0, 300))]
        for item in r.sample(items, r.randint(0, 2)):
            item = [w if r.random() > 0.03 else word() for w in item]
            at = r.randint(0, len(own))
            own[at:at] = item
        docs.append(own)
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    expected = {
        (d, i) for d, own in enumerate(docs) for i, item in enumerate(items)
        if shingles(item) and 100 * len(shingles(item) & shingles(own)) >= 80 * len(shingles(item))
    }
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(0, " ".join(items[0])), (500, None), (None, "a b c d e f")],
        "item_id long, text string",
    )
    table = spark.createDataFrame([(i, ", ".join(w).upper()) for i, w in enumerate(docs)] + [(900, None)], "doc_id long, text string")
    found = contained_items(table, benchmark).collect()
    assert expected and sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    for r in found:
        item = shingles(items[r.item_id])
        assert r.containment == len(item & shingles(docs[r.doc_id])) / len(item)
    assert contained_items(table, benchmark.limit(0)).count() == 0


def test_benchmark_shingles_stay_out_of_the_workers(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MOST_BITS", 1 << 10)
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(19)), lambda i: F.concat(F.lit("w"), F.col("id") * 20 + i)))
    benchmark = spark.range(2000).select(F.col("id").alias("item_id"), text.alias("text"))
    table = benchmark.where("item_id % 100 = 0").select(F.col("item_id").alias("doc_id"), "text")
    assert len(key_filter.key_filter(benchmark.select("item_id"))) == 128
    assert sorted(map(tuple, contained_items(table, benchmark).collect())) == [(i, i, 1.0) for i in range(0, 2000, 100)]


def test_keys_and_tokens_are_masked_where_a_word_announces_them(spark):
    texts = ['token = "cb1a9fee807a05366fcb8b6c95c7c565ede51a72" x', "api_key: AbCdEf0123456789xyz", "the token cb1a9fee807a05366fcb8b6c", "token = aaaaaaaaaaaaaaaaaaa1"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").orderBy("id")
    got = [r[0] for r in df.select(without_personal_data(F.col("text"))).collect()]
    assert got == ['token = "[secret]" x', "api_key: [secret]", *texts[2:]]


def test_main_text_is_where_most_text_is():
    story = "".join(f"<p>Paragraph {i} of a story that is told in a plain block of the page.</p>" for i in range(6))
    whole = "\n".join(f"Paragraph {i} of a story that is told in a plain block of the page." for i in range(6))
    assert extract(f"<div>{story}</div><article><a href=x>Teaser</a></article>").startswith(whole)
    assert extract(f"<div>{story}</div><article><h2>Next</h2><p>Read on.</p></article>").startswith(whole)
    assert extract(f"<p>Short line outside of it.</p><article>{story}</article><p>Another line.</p>") == whole
    assert extract("<article><p>Tiny.</p></article>") == "Tiny."


def test_unknown_elements_stay_within_their_line():
    page = "<p>one <acronym>two</acronym> <ruby>three<rt>3</rt></ruby> <my-word>four</my-word></p><section>five</section>"
    assert extract(page) == "one two three3 four\nfive"
