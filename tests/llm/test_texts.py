"""Operators on pages, conversations, secrets, pieces and vectors, on small made-up rows."""

import os

import numpy as np
import pytest

from chartline.llm import chat, neighbours, pieces, secrets
from chartline.llm.character_net import encode
from chartline.llm.templates import TemplateError, compile_template
from chartline.llm.web_pages import main_texts

# Made-up texts with control strings of chat formats, and a made-up key.
CONTROL = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>", "\\", "<\\|", "[\\INST]", "", "<<SYS>>"]
KEY = "0123456789abcdef0123456789abcdef01"


def test_pages(spark):
    page = "<html><body><div>Site {h}<a>menu</a></div><div><p>One &amp; {i}<br>two\n three</p><aside>ad</aside></div></body></html>"
    rows = [(i, f"http://h.org/{i}", page.format(h="h", i=i)) for i in range(6)]
    article = "<nav>x</nav><article><h1>T</h1><p><b>a<p>b &lt;c<div class='user-comments'>no</div><script>'</p>'</script></article><p>after"
    rows += [(10, None, article), (11, "u", None), (12, "u", ""), (13, "u", "<p>cut &am")]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"One & {i} two three" for i in range(6)}, 10: "T\na\nb <c", 11: "", 12: "", 13: "cut &am"}


def texts_of(spark, rows):
    return {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}


def test_template_inside_articles(spark):
    page = "<p>top {i}</p><main><h1>Same title</h1><p>Same words.</p><div class='x1'><p>Tell friends</p></div><div><p>Own {i}</p></div></main>"
    rows = [(i, f"http://h.org/{i}", page.format(i=i)) for i in range(6)]
    # One article under many addresses, with other text around it, is no template.
    rows += [(10 + i, f"http://k.org/{i}", f"<p>{i}</p><article><div><p>Once</p></div></article>") for i in range(6)]
    rows += [(20, "http://h.org/20", "<p>around</p><main><div class='x1'><p>Tell friends</p></div></main>")]
    assert texts_of(spark, rows) == {**{i: f"Same title\nSame words.\nOwn {i}" for i in range(6)}, **{10 + i: "Once" for i in range(6)}, 20: ""}


def test_templates_of_a_large_host(spark):
    menu, shared = "<div><a>Sport</a> <a>News</a></div>", "<p>Shared words.</p>"
    rows = [(i, f"http://h.org/{i % 9}/{i}", f"{menu * (i < 9)}{shared * (i % 10 == 0)}<p>Own {i}</p>") for i in range(90)]
    assert texts_of(spark, rows) == {i: "Shared words.\n" * (i % 10 == 0) + f"Own {i}" for i in range(90)}


def test_names_made_from_titles(spark):
    work = "<section id='related-work'><h2 id='search-algorithms'>Search</h2><p class='notice'>Mind this.</p></section>"
    parts = "<div class='wide share-buttons'>Share</div><div class='comments'>Nice</div><div role='search'>Find</div>"
    rows = [(1, "http://h.org/1", f"<main>{work}{parts}</main>"), (2, "http://h.org/2", f"{work.replace(' class=', ' data-id=')}<div id='site-footer'>End</div>")]
    assert texts_of(spark, rows) == dict.fromkeys((1, 2), "Search\nMind this.")


def test_parts_that_few_articles_share(spark):
    shared = "<div><p>Shake well before use.</p></div><div><ul><li>One</li><li>Two</li></ul></div>"
    rows = [(i, f"http://h.org/{i}", f"<main><p>Own {i}</p>{shared * (i < 5)}</main>") for i in range(60)]
    assert texts_of(spark, rows) == {i: f"Own {i}" + "\nShake well before use.\nOne\nTwo" * (i < 5) for i in range(60)}


def test_attributes_comments_and_readers(spark):
    pages = [
        "<main><p><a title=Bob's>Bob</a> said it's so.</p><p>More.</p></main>",
        "<main><p>A<!-->B<!--->C<!-- x --!>D</p></main>",
        "<main><p>Text</p><section id='comments'><p>Nice</p></section><div class='comment'>Hm</div><ol class='commentlist'><li>No</li></ol></main>",
        "<main><p>Text</p><div class='notice'>Cookies</div><div class='advert-box'>Buy</div></main><article class='comment'>Me too</article>",
        "<main><section id='related-work'><p>Earlier</p></section></main>",
    ]
    found = texts_of(spark, [(i, f"http://{i}.org/", page) for i, page in enumerate(pages)])
    assert list(map(found.get, range(5))) == ["Bob said it's so.\nMore.", "ABCD", "Text", "Text", "Earlier"]
    assert texts_of(spark, [(1, "u", "<p>é &lt; " + "word " * 300_000)] * 2) == {1: "é < " + ("word " * 300_000).strip()}


def test_templates():
    source = "{% for m in ms %}{% if loop.first %}>{% elif not loop.last %},{% else %}.{% endif %}{{ m.t|up + 'a' + 'b' }}{% endfor %}"
    render = compile_template(source, {"up": str.upper})
    assert "".join(t for t, _ in render({"ms": ({"t": c} for c in "xyz")})) == ">Xab,Yab.Zab"
    assert "".join(t for t, _ in render({"ms": []})) == ""
    assert list(compile_template("a{% generation %}b{% endgeneration %}", {})({})) == [("a", False), ("b", True)]
    for wrong in ("{{ x() }}", "{% for %}", "{{ 'a }}", "{% if x %}", "{{ x|gone }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


def test_conversations_read_back(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(CONTROL)] + [(None, 0, None, None), (2, None, "user", "hi")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert all(chat.unescape(chat.escape(t)) == t for t in CONTROL)
    made = {r.conv_id: r for r in chat.formatted_conversations(table).collect()}
    trained = [chat.unescape(made[1].formatted[s.start : s.end]) for s in made[1].trained]
    assert trained == [t for t in CONTROL[1::2] if t]
    digests = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert digests[1].n_turns == len(CONTROL) and digests[1].loss_chars == sum(map(len, trained))
    assert digests[1].formatted_chars == len(made[1].formatted) and digests[None].n_turns == 1


def test_secrets(spark):
    rows = [(1, f"é token = '{KEY}' AKIA{'A' * 12} AKIA1"), (2, None), (3, "password: short"), (4, f"PASSWORD={'x1' * 5}")]
    rows += [(10 + i, f"at {10**16 + i * 977} and token: {KEY[i:] + KEY[:i]} end") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(table).collect()}
    assert found[1].spans.startswith("assign:2:") and ",hex:" in found[1].spans and (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert (found[2].spans, found[3].spans, found[4].spans) == ("", "", "assign:0:19")
    assert all("learned" not in found[10 + i].spans for i in range(30))
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table).collect()}
    assert clean[2] is None and clean[4] == "[secret]" and KEY not in clean[1]


def test_secrets_of_other_formats(spark):
    # Made-up tokens for the test; no such keys exist.
    pick = np.random.default_rng(2)
    letters = list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789")
    made = ["".join(pick.choice(letters, 36)) for _ in range(40)]
    tokens = [f"ghp_{m}" if i % 2 else "/home/user/projects/reports/archive/backup/" + m for i, m in enumerate(made)]
    rows = [(i, f"then we used {token} for the job") for i, token in enumerate(tokens)]
    rows += [(100 + i, f"see /home/user/reports/part/{i}/summary.txt or {10**16 + i * 977} there") for i in range(60)]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum("learned:13:" in found[i] for i in range(40)) >= 36
    assert sum("learned" in found[100 + i] for i in range(60)) <= 1


def test_secrets_are_learned_from_all_findings(spark, monkeypatch):
    # Numbers and keys made up for the test; no such keys exist.
    numbers = {str(10**17 + i) for i in range(3500)}
    docs = spark.createDataFrame([(f"see part {number} there",) for number in numbers], "text string")
    start = secrets.BEFORE
    windows = [row.window for row in secrets.training_examples(docs).where("label = 0").collect()]
    assert numbers <= {window[start : start + 18] for window in windows}
    monkeypatch.setattr(secrets, "TOGETHER", 1500)
    net, threshold = secrets.train_detector(docs)
    made = [secrets.generated_secret(window) for window in windows[:1000]]
    found, wrong = (net.probability(encode(part, start + secrets.INSIDE + secrets.AFTER)) >= threshold for part in (made, windows))
    assert found.mean() > 0.9 and wrong.mean() < 0.01


def test_pieces_decode_to_the_text():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    with open(pieces.tokenizer_file(), "rb") as f:
        model = f.read()
    texts = ["", " ", "a  b", "The quick brown fox, naïvely\n\tjumped", "▁ mark", "😀 x\0y", "long" * 50]
    plain, varied, other = (pieces.PieceCoder(model, *x) for x in ((0.0,), (0.3, 1), (0.3, 2)))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [[np.frombuffer(x, np.int32) for x in coder.encode_all(texts)] for coder in (plain, varied, other)]
    for k, text in enumerate(texts):
        assert all(plain.decode(each[k]) == text for each in ids)
        assert "▁" in text or "\0" in text or ids[0][k].tolist() == library.encode(text)
    assert ids[1][3].tolist() != ids[2][3].tolist()
    held = zip(varied.variants, varied.coded, varied.candidates.tolist(), strict=True)
    assert all(varied._spelt(variant) == (coded, seen) for variant, coded, seen in held)


def test_pieces_vary_from_place_to_place():
    pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    with open(pieces.tokenizer_file(), "rb") as f:
        coder = pieces.PieceCoder(f.read(), 0.1)
    word, other = " international", " " + "segmentation" * 3
    texts = [f"{i}" + (word + other) * 100 for i in range(20)]
    coded = coder.encode_all(texts)
    assert coded == coder.encode_all(texts) and [coder.decode(np.frombuffer(x, np.int32)) for x in coded] == texts
    cuts = [{tuple(coder.out[i] for i in np.frombuffer(x, np.int32)) for x in coder.coded if coder.decode(np.frombuffer(x, np.int32)) == w[1:]} for w in (word, other)]
    assert min(map(len, cuts)) > 10
    held = zip(coder.variants, coder.coded, coder.candidates.tolist(), strict=True)
    assert all(coder._spelt(variant) == (ids, seen) for variant, ids, seen in held)
    whole = np.frombuffer(coder.coded[coder.number[word.replace(" ", pieces.SPACE)]], np.int32)
    kept = sum(np.frombuffer(x, np.int32).tolist().count(whole[0]) for x in coded) / 2000
    assert len(whole) == 1 and 0.1 < kept < 0.9


def test_documents_as_pieces(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    rows = [(1, "some words to cut " * 50, 0), (1, "some words to cut " * 50, 1), (2, None, 0), (3, "", 0), (None, "▁ naïve\0", 0), (4, "x" * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int").repartition(3)
    got = pieces.encoded_documents(docs, pieces.tokenizer_file(), 0.1).collect()
    assert len(got) == len(rows) and all(r.lossless and r.n_tokens == len(r.ids) for r in got)
    assert [r.ids for r in got if r.doc_id in (2, 3)] == [[], []]
    first, second = (r.ids for r in got if r.doc_id == 1)
    assert first == second
    assert pieces.encoded_documents(docs.limit(0), pieces.tokenizer_file()).count() == 0


def test_neighbours(spark):
    pick = np.random.default_rng(1)
    points = pick.normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000 + i, points[5].tolist()) for i in range(30)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [1.0, None]), (None, points[1].tolist()), (3100, [1.0, 2.0]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0 or vec_id = 5")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    sound = {i: np.array(v, np.float64) for i, v in rows if i is not None and v and len(v) == 16 and np.isfinite(v).all() and any(v)}
    hits = 0
    for q in got:
        exact = sorted((float(np.sqrt(((sound[q] - v) ** 2).sum())), i) for i, v in sound.items() if i != q)[:10]
        hits += len(set(exact) & set(got[q]))
    assert 3100 not in got and 3000 not in got
    assert got[5] == [(0.0, 2000 + i) for i in range(10)]
    assert hits / (10 * len(got)) >= 0.9
