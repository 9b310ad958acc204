"""Text operators against plain versions on small rows, odd ones included."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradeledger.llm import html, jaccard, language, lines, mixing, packing, privacy, urls
from tradeledger.sources import stage

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_removed string"


def docs(spark, texts, **more):
    rows = [(i, t, more.get("lang"), more.get("source"), len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(random_, text, letters, most):
    out = list(text)
    for _ in range(random_.randint(0, most)):
        at = random_.randint(0, len(out))
        if random_.random() < 0.5 or not out:
            out.insert(at, random_.choice(letters))
        else:
            out.pop(min(at, len(out) - 1))
    return "".join(out)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_edit_distance_and_segments(most):
    rnd = random.Random(most)
    for _ in range(1500):
        a = "".join(rnd.choice("abc") for _ in range(rnd.randint(0, 12)))
        b = changed(rnd, a, "abc", 4)
        near = edits(a, b) <= most
        assert lines.within(a, b, most) == near
        if near and min(len(a), len(b)) > most:
            short, long = sorted((a, b), key=len)
            assert set(lines.segment_keys(short, most)[0]) & set(lines.segment_keys(long, most)[1])


def test_repeated_lines(spark):
    long = "this line is long enough to count"
    texts = [f"{long}\nshort", f"{long}!\nshort\nanother line that is long enough", None, "", long,
             f"new text of enough characters\n{long}"]
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert [got[i]["text"] for i in range(6)] == [
        texts[0], "short\nanother line that is long enough", None, "", "", "new text of enough characters"]
    assert [got[i]["n_removed"] for i in range(6)] == [0, 1, 0, 0, 1, 1]
    assert lines.drop_repeated_lines(docs(spark, [])).count() == 0


def test_short_lines_of_repeated_runs(spark):
    menu, long = "Home\nAbout us\nContact\nImprint", "this line is long enough to count"
    texts = [f"{menu}\n{long}\n\nYes.", f"{menu}\na new line that is long enough\nYes.", f"Yes.\n{long}\n\nNo.",
             f"{menu}\n{long}\n\nYes.", "Yes.", "0\n" * 30 + "0"]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert [got[i] for i in range(5)] == [
        texts[0], "a new line that is long enough\nYes.", "", "", "Yes."]
    assert got[5].count("0") >= 20


def test_lines_with_changed_words(spark):
    rnd = random.Random(3)

    def words(n):
        return ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(n)]

    bases = [words(n) for n in (9, 12, 14, 15, 16, 22, 23, 40, 90, 400)]
    texts = [" ".join(b) for b in bases]
    for base in bases:
        at = rnd.randrange(len(base))
        texts += [" ".join(base[:at] + ["replaced"] + base[at + 1:]), " ".join(base[:at] + ["added"] + base[at:])]
        many = list(base)
        for k in range(0, len(base), 3):
            many[k] = "other" + str(k)
        texts.append(" ".join(many))
    for base in bases[6:]:
        most, spread = lines.changed_words(len(base)), list(base)
        for k in range(most):
            spread[(k + 1) * len(base) // (most + 1)] = "changed"
        texts.append(" ".join(spread))
    got = {r["doc_id"]: r["n_removed"] for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    want = {i: int(any(lines.near(t, earlier) for earlier in texts[:i])) for i, t in enumerate(texts)}
    assert got == want
    assert [want[i] for i in range(10, 40)] == [1, 1, 0] * 10 and all(want[i] for i in range(40, len(texts)))


def test_similar_texts_match_brute_force(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = [rnd.choice(words) for _ in range(rnd.randint(8, 120))]
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 30))):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))

    def sets(text):
        found = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    all_sets = [sets(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(all_sets):
            for j, b in enumerate(all_sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    # A small part size, so that groups are cut into parts.
    got = {r["id"]: (r["n_shingles"], r["component"])
           for r in jaccard.similar_texts(docs(spark, texts), block=150).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(all_sets)}
    assert jaccard.similar_texts(docs(spark, [])).count() == 0


def test_shared_passages_alone_do_not_gather_texts(spark, monkeypatch):
    """Every text quotes the one before it, which makes none of them similar; some also have near copies."""
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    passages = [rnd.choices(words, k=40) for _ in range(41)]
    texts, expected = [], []
    for number, (before, after) in enumerate(zip(passages, passages[1:])):
        base = [*before, *rnd.choices(words, k=110), *after]
        first = len(texts)
        for _ in range({5: 3, 20: 15}.get(number, 1)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
            expected.append(first)
    stored = {}
    monkeypatch.setattr(jaccard, "stage", lambda df, name: stored.setdefault(name, stage(df, name)))
    got = {r["id"]: r["component"] for r in jaccard.similar_texts(docs(spark, texts)).collect()}
    assert got == dict(enumerate(expected))
    assert {r["node"] for r in stored["similar-groups"].collect()} == {i for i, e in enumerate(expected) if expected.count(e) > 1}


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(2)
    kinds = {"x": "the and ing tion er".split(), "y": "der und keit sch ung".split()}
    rows = [(i, " ".join("".join(rnd.choices(kinds[k], k=2)) for _ in range(30)), k)
            for i, k in enumerate("xy" * 60)]
    known = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    models = language.train(known)
    odd = [(1000, None, "x"), (1001, "12 34 !", "x"), (1002, "", None)]
    judged = spark.createDataFrame(rows[80:] + odd, known.schema)
    got = {r["doc_id"]: r["l"] for r in judged.select("doc_id", language.identify(judged, models).alias("l")).collect()}
    assert all(got[i]["lang"] == k and got[i]["accepted"] for i, _, k in rows[80:])
    assert all(got[i]["lang"] == "und" and got[i]["score"] == 0 and not got[i]["accepted"] for i, _, _ in odd)
    nothing = language.train(known.where("false"))
    assert judged.select(language.identify(judged, nothing)["lang"].alias("lang")).distinct().collect()[0][0] == "und"


def test_scoring_many_texts_takes_little_memory():
    texts = ["some words that come again and again " * 60] * 500
    grams, n = np.unique(language._grams(texts[:1])[0], return_counts=True)
    models = language.LanguageModels.fit(pd.DataFrame({"lang": "x", "gram": grams.view(np.int64), "n": n}))
    language._letters()
    tracemalloc.start()
    models.entropies(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000


def test_long_texts_score_like_short_ones(monkeypatch):
    text = "a rather long text, cut in many places " * 20
    whole = language._grams(next(language._pieces([text]))[1])[0]
    monkeypatch.setattr(language, "_CHUNK", 50)
    cut = np.concatenate([language._grams(parts)[0] for _, parts in language._pieces([text])])
    assert Counter(whole.tolist()) == Counter(cut.tolist())


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join("w" * rnd.randint(1, 300)), None, rnd.choice(["a", "b", "c", None]), 0, "") for i in range(800)]
    rows += [(900, None, None, "a", 0, ""), (901, "", None, "empty", 0, "")]
    table = spark.createDataFrame(rows, DOCS)
    plan = mixing.mixing_plan(table).toPandas()
    assert len(plan) == len(rows) and (plan["taken"] <= 2 * plan["size"]).all()
    by = plan.groupby(plan["source"].fillna("~"))
    taken, target, size = by["taken"].sum(), by["target"].first(), by["source_size"].first()
    assert (abs(taken - target) <= 0.001 * size + 1).all()
    assert target.sum() == pytest.approx(1.5 * size.sum()) and (target <= 2 * size).all()
    again = mixing.mixing_plan(table.repartition(5)).toPandas()
    assert plan.set_index("id")["copies"].sort_index().equals(again.set_index("id")["copies"].sort_index())
    assert mixing.mixed(table).count() == plan["copies"].sum()
    assert mixing.mixed(table.where("false")).count() == 0


def test_packing_places_every_piece_once():
    rnd = np.random.default_rng(1)
    for capacity, lengths in ((64, rnd.integers(1, 65, 3000)), (7, rnd.integers(1, 8, 50)), (100, np.array([100, 1, 99]))):
        counts = np.bincount(lengths, minlength=capacity + 1)
        runs = packing.packing_plan(counts)
        used = Counter()
        for size in range(1, capacity + 1):
            own = runs[runs[:, 0] == size]
            ends = np.append(own[1:, 1], counts[size])
            for (_, first, sequence, offset), end in zip(own, ends):
                for k in range(end - first):
                    for place in range(offset, offset + size):
                        used[sequence + k, place] += 1
        assert set(used.values()) == {1} and len(used) == lengths.sum()
        ends = Counter(s for s, _ in used)
        assert all((s, n - 1) in used for s, n in ends.items())
        assert len(ends) <= 1.1 * lengths.sum() / capacity + 1


def test_personal_spans_match_their_patterns():
    # The addresses and numbers are made up for this test.
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rnd = random.Random(8)
    parts = ["a.b@c-d.org", "x@@y.z", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+", " ", ".", "-", "7", "é", "a@b", ",", "0.0.0.0.0"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 8)))
        want = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text)]
        want = [s for s in want if s[1] == 0 or _valid(s[1], text[s[0]:s[2]])]
        assert privacy.personal_spans(text) == sorted(want), text
    assert privacy.personal_spans("1" * 100_000 + "@" + "a" * 100_000) == []


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 3:
        return 10 <= len(digits) <= 15
    total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1]))
    return 14 <= len(digits) <= 19 and total % 10 == 0


def test_terms_that_reveal_an_address(spark):
    # An invented nickname stands beside an invented address in different texts, and nowhere else.
    filler = ["many things happen", "rain fell all day", "trains were late", "coffee was cold"]
    texts = [f"{f} zorblax <z@example.org> {f[::-1]}" for f in filler] + filler * 5 + [None, ""]
    got = {r["id"]: r["spans"] for r in privacy.personal_data(docs(spark, texts)).collect()}
    for i in range(4):
        found = {(privacy.KINDS[s["kind"]], texts[i][s["start"]:s["end"]]) for s in got[i]}
        assert found == {("email", "z@example.org"), ("term", "zorblax")}
        clean = privacy.sanitised(texts[i], [tuple(s) for s in got[i]])
        assert "zorblax" not in clean and "<email>" in clean
    assert not any(got[i] for i in range(4, len(texts)))


def test_a_term_beside_an_address_that_occurs_once(spark):
    # The name and the address are invented; the second text is a copy of the first.
    text = "rain fell while zorblax <z@example.org> had coffee"
    texts = [text, text] + ["rain fell while many had coffee and trains were late"] * 400
    got = {r["id"]: r["spans"] for r in privacy.personal_data(docs(spark, texts)).collect()}
    for i in range(2):
        assert [text[s["start"]:s["end"]] for s in got[i]] == ["zorblax", "z@example.org"]
    assert not any(got[i] for i in range(2, len(texts)))


def test_rendering():
    page = """<title>no</title><h1>Head</h1><p>one <b>two</b>three<p>next<br>line<ul><li>a<li>b<ol start=3><li>x</ol></ul>
    <table><tr><th>Name<th>Qty<tr><td>apple<td>3</table><div style="display:none">no</div><pre>a\n  b</pre>&amp;z"""
    assert html.visible_text(page) == ("Head\n\none twothree\n\nnext\nline\n\n- a\n- b\n  3. x\n\n"
                                       "Name   Qty\napple  3\n\na\n  b\n\n&z")
    assert html.visible_text(None) is None and html.visible_text("") == ""
    assert html.visible_text("<div>" * 3000 + "x") == "x" and html.visible_text("<a " * 20_000) == ""
    assert html.visible_text("a<![if x]>b</td></p>") == "ab"


def test_a_head_ends_without_its_tag():
    assert html.visible_text("<head><title>T</title><p>Hello") == "Hello"
    assert html.visible_text("<head><meta charset=x><script>no</script>\n Hello <b>you</b>") == "Hello you"
    assert html.visible_text("<head><title>T</title><style>no</style></head>Hello") == "Hello"


def test_less_than_is_text():
    assert html.visible_text("<p>so if a < b then c <3 d") == "so if a < b then c <3 d"
    assert html.visible_text("1 < 2 and more <a href=") == "1 < 2 and more"


def test_preformatted_text_keeps_its_form():
    assert html.visible_text("<pre><code>if a:\n    b  = 1\n</code></pre>c") == "if a:\n    b  = 1\n\nc"
    assert html.visible_text("<pre>a <b>b</b> c<br>  d<div>e</div>f</pre>") == "a b c\n  d\ne\nf"


def test_urls(spark):
    cases = [(1, "https://Shop.Example.COM/en/1?x=1", "shop.example.com", "/en/1", "example.com/en/", "block"),
             (2, "http://www.example.com/en/a#b", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
             (3, "http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
             (4, "http://example.com", "example.com", "", None, None),
             (5, None, "", "", None, None), (6, "no scheme", "", "", None, None),
             (7, "x://y.com/z://q", "y.com", "/z://q", "com/", "allow")]
    pages = spark.createDataFrame([(*c[:2], "clash") for c in cases], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in urls.judged(pages).collect()}
    for key, _, host, path, rule, verdict in cases:
        row = got[key]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert urls.judged(pages.where("false")).count() == 0
    assert urls.judged(pages.where("page_id = 5")).first()["verdict"] == "allow"


def test_tokens_survive_packing(spark, monkeypatch):
    import os
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't  stop\n\nnow, 1234 ÉTÉ <|endoftext|>", "", None, "word " * 300, "same", "same", "a\tb\u00a0c\x1cd"]
    pieces = packing.tokenized(docs(spark, texts), path, length=64).persist()
    placed = packing.packed(pieces, length=64).toPandas().sort_values(["id", "piece"])
    tokenizer = Tokenizer.from_file(path)
    for i, rows in placed.groupby("id"):
        ids = np.frombuffer(b"".join(rows["ids"]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
    ends = placed.sort_values(["sequence_id", "offset"])
    assert (ends.groupby("sequence_id")["length"].cumsum() - ends["length"] == ends["offset"]).all()
    assert packing.packed(pieces.where("false"), length=64).count() == 0
