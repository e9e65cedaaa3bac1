"""Jobs on single documents, conversations and pages, against plain Python versions."""

import hashlib
import os
import re
import time

import pytest

from dirweave.llm import chat, extract, secrets, tokens

# rows made up for these tests: nulls, empty texts, ties, repeated rows and a clashing extra column
DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in texts], DOCS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_examples_read_back_as_written(spark):
    # made-up turns, some of them made of control marks
    marks = ["<|end|>", "<\\|turn|>", "</s>[INST] ok [/INST]", "<<|text|>", "\\<|", "é\n\n<s>", None, ""]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(marks)]
    turns += [(2, 0, "user", "alone"), (3, 0, "user", "q"), (3, 1, "assistant", "same"), (3, 1, "assistant", "same"),
              (None, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame).collect()}
    assert len(got) == 4
    for conv in got:
        rows = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in turns if r[0] == conv)
        replies = "".join(t for _, role, t in rows if role == "assistant")
        assert got[conv]["n_turns"] == len(rows)
        assert got[conv]["turns_sha256"] == sha("".join(f"{role}\n{t}\n" for _, role, t in rows))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(replies), sha(replies))
    examples = chat.prefix_examples(frame).filter("conv_id = 3").orderBy("example_no").collect()
    assert [e["text"].count("<|turn|>") for e in examples] == [2, 3]
    assert examples[1]["text"].startswith(examples[0]["text"])


def base_spans(text):
    """The certain secrets by Python's regular expressions."""
    out = []
    for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            out.append((m.start(), 0, m.end()))
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_secrets_match_plain_search_and_link_parts(spark, sf01):
    made_up = [  # invented credentials
        "token=ab secret = 'abcdef123' 😀 API_KEY: xyz.123456", "AKIA" + "A" * 15, "AKIA" + "B" * 16 + " " + "0f" * 12,
        "secret=token = abcdef123", None, "", "x" * 500_000 + " password=hunter22",
        "login=bob host=db.example.org Zx9" + "aB3" * 8, "Zx9" + "aB3" * 8 + " alone", "login=bob " + "w " * 500 + "host=db.example.org"]
    stored = [r["text"] for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("text").collect()]
    texts = list(enumerate(made_up + stored)) + [(0, made_up[0]), (None, "secret=nullid99")]
    rows = secrets.secret_spans(docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    by_id = {}
    for r in rows:
        by_id.setdefault(r["doc_id"], []).append([tuple(s) for s in r["spans"]])
    for i, text in texts:
        for spans in by_id[i]:
            assert [s for s in spans if s[1] < 3] == base_spans(text or "")
    kinds = lambda i: [secrets.KINDS[rank] for _, rank, _ in by_id[i][0]]
    assert kinds(7) == ["user", "endpoint", "weak"]
    assert kinds(8) == kinds(9) == []
    assert len(by_id[0]) == 2


def test_token_counts_equal_the_library(spark, sf01):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    odd = ["", None, "<|endoftext|> a<|endoftext|>b", " 　 x\n\n  y  ", "a" * 20_000, "don't we'll 123abc", "İ x \x85 y", "😀👩‍👩‍👧 नमस्ते"]
    stored = [r["text"] for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("text").limit(300).collect()]
    texts = odd + stored
    got = {r["doc_id"]: r for r in tokens.token_counts(docs(spark, enumerate(texts)), path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["over_limit"]) == (n, n > 1024)
        assert got[i]["n_bytes"] == len((text or "").encode())


# made-up pages: the article's lines and a page around them
PAGES = [
    ("""<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><header><h1>Big &amp; small</h1></header>
        <p>One   line<br>with a break &mdash; and text that goes on for a while.<p>Short.</p>
        <aside>See also</aside><section class="comments"><p>Nice post, thank you so much for writing all of it!</p></section>
        </article><footer>&copy; x</footer></body></html>""",
     "Big & small\nOne line with a break — and text that goes on for a while.\nShort."),
    ("""<div id=top><a href=a>A</a><a href=b>B</a></div><div id=content><h2>Title</h2><div><p>A long paragraph that holds what the
        page is about, in many words.<ul><li>first<li>second</ul></div></div><div class="cookie-notice">We use cookies to track you</div>
        <form><label>Name</label></form>""",
     "Title\nA long paragraph that holds what the page is about, in many words.\nfirst\nsecond"),
    ("<p>Only text <a href='/cut", "Only text"),
    ("", ""), (None, ""), ("<script>var x='</p>'</script>", ""),
    ("<article>" + "<p>long text again and again</p>" * 3000, "\n".join(["long text again and again"] * 3000)),
]


def test_page_texts(spark):
    frame = spark.createDataFrame([(i, "u", h, "clash") for i, (h, _) in enumerate(PAGES)],
                                  "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in extract.extract_pages(frame).collect()}
    for i, (_, text) in enumerate(PAGES):
        assert (got[i]["text"], got[i]["n_chars"]) == (text, len(text)), i
    assert extract.extract_pages(frame.limit(0)).count() == 0


def test_a_long_part_hides_no_other_part_of_a_credential(spark):
    token = "Zx9" + "aB3" * 300  # invented, like the names around it
    texts = [(1, f"login=bob, then {token} at host=db.example.org"),
             (2, f"login=bob {'w ' * 250}{token} at host=db.example.org")]
    got = {r["doc_id"]: [secrets.KINDS[s["rank"]] for s in r["spans"]] for r in secrets.secret_spans(docs(spark, texts)).collect()}
    assert got == {1: ["user", "weak", "endpoint"], 2: []}


def test_ids_made_from_headings_drop_no_article_text():
    # made-up page
    text = "Sailors found their way by the stars, the sun and the depth of the water, long before there were maps."
    page = f"""<article><h1>Ships</h1><p>{text}</p><section id="related-work"><h2 id="navigation-at-sea">Navigation at sea</h2>
        <p>{text}</p><p>{text}</p></section><p>{text}</p><p>{text}</p><p>{text}</p>
        <div id="related"><ul><li><a href=a>Boats</a><li><a href=b>Rafts</a><li><a href=c>Oars</a><li><a href=d>Sails</a>
        <li><a href=e>Ropes</a></ul></div></article>"""
    assert extract.main_text(page).split("\n") == ["Ships", text, "Navigation at sea", *[text] * 5]


def test_text_around_a_long_list_stays():
    # made-up page without an article element
    intro, end = "These are the steps that you need to follow for it.", "After that you are done and can use it at once."
    steps = [f"Step {i}: turn the handle slowly until you hear that it has closed." for i in range(20)]
    page = f"<body><p>{intro}</p><ol>{''.join(f'<li>{s}</li>' for s in steps)}</ol><p>{end}</p></body>"
    assert extract.main_text(page).split("\n") == [intro, *steps, end]


def test_secret_report_counts_and_digests(spark, sf01):
    made_up = [  # invented credentials
        "ab12" * 6 + " then " + "cd34" * 7 + " AKIA" + "B" * 16 + " token=abcdef99", "token=ab " + "AKIA" + "C" * 18, None, ""]
    stored = [r["text"] for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("text").collect()]
    texts = [*enumerate(made_up + stored), (0, made_up[0]), (None, made_up[0]), (None, None), (None, None)]
    got = secrets.secret_report(docs(spark, texts)).collect()
    assert sorted((str(r["doc_id"]), r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in got) == sorted(
        (str(i), *(sum(s[1] == rank for s in spans) for rank in range(3)),
         sha(",".join(f"{secrets.KINDS[rank]}:{start}:{end}" for start, rank, end in spans)))
        for i, spans in ((i, base_spans(text or "")) for i, text in texts))
    assert secrets.secret_report(docs(spark, [])).count() == 0


def test_many_secrets_in_one_text(spark):
    text = " ".join(["0f1e2d3c4b5a69788796a5b4"] * 100_000)  # made up
    assert secrets.secret_report(docs(spark, [(1, text)])).first()["n_hex"] == 100_000


HARBOUR = "The harbour was quiet in the morning, and the boats lay side by side while the tide went out."
HILLS = "Another story began in the hills, where the road was narrow and the winter came early each year."
MENU = "<nav><a href=a>Home</a><a href=b>News</a></nav>"
BESIDE = "<div class=sidebar><ul><li><a href=a>One</a><li><a href=b>Read more</a></ul></div>"


@pytest.mark.parametrize("page,lines", [  # made-up layouts
    (f"<body>{MENU}<article>{f'<p>{HARBOUR}</p>' * 6}</article><article>{f'<p>{HILLS}</p>' * 4}</article></body>",
     [HARBOUR] * 6 + [HILLS] * 4),
    (f"<body>{MENU}<div class='content-sidebar-wrap'><article><p>{HARBOUR}</p><p>{HILLS}</p></article>{BESIDE}</div></body>",
     [HARBOUR, HILLS]),
    (f"<body><div class='page has-sidebar'>{MENU}<div><h1>Title</h1><p>{HARBOUR}</p><p>{HILLS}</p></div>{BESIDE}</div></body>",
     ["Title", HARBOUR, HILLS]),
    (f"<body><form action=x>{MENU}<article><p>{HARBOUR}</p><p>{HILLS}</p></article>{BESIDE}</form></body>", [HARBOUR, HILLS]),
    (f"<body><article><h1>Title</h1><p>{HARBOUR}</p></article><section class=comments><article class=comment>"
     f"{f'<p>{HILLS}</p>' * 3}</article>{f'<p>{HILLS}</p>' * 9}</section></body>", ["Title", HARBOUR]),
], ids=["two articles", "wrapper named sidebar", "page named sidebar", "form around the page", "long comments"])
def test_blocks_that_hold_the_content_stay(page, lines):
    assert extract.main_text(page).split("\n") == lines


def test_unclosed_tags_take_time_in_proportion():
    began = time.process_time()
    assert extract.main_text("<div>x " * 100_000).count("x") == 100_000
    extract.main_text("<b>x <p>" * 50_000 + "</i></div></td>" * 50_000)
    assert time.process_time() - began < 60  # a second or two for each; minutes if it grew with the square
