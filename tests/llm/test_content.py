import os
import random
import re
import time
from collections import Counter
from html.parser import HTMLParser

from twofold.llm import chat, decontamination, html_text, quality_model, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(2)
    clean = [" ".join(f"w{draw.randrange(900)}" for _ in range(80)) for _ in range(120)]
    junk = [t.replace(" ", "%% ") for t in clean[:9]]
    odd = [None, "", "a\na\n a\n\na", "é é é é é", "to be or not " * 40]
    texts = clean + junk + odd
    rows = [(i, t, None if i % 7 == 0 else "en", "s", "x") for i, t in enumerate(texts)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string"))
    found = {r.doc_id: r for r in judged.collect()}
    assert [tuple(found[i])[1:6] for i in range(len(texts))] == [expected_counts(t) for t in texts]
    assert [i for i in found if found[i].kept] and {i for i in found if found[i].kept} == set(range(len(clean)))
    assert found[len(clean)].failed == ["symbols"] and found[len(texts) - 1].base_failed


def test_verdicts_do_not_switch_with_the_size_of_a_source(spark):
    draw = random.Random(7)
    make = lambda mark: " ".join(f"w{draw.randrange(1000, 10000)}{mark if i % 4 == 0 else ''}" for i in range(80))
    rows = [(i, make(""), "en", "large") for i in range(400)] + [(i, make("#"), "en", "small") for i in range(400, 490)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.where("kept").count() == len(rows)


def test_leaks_are_found_when_edited_and_clean_documents_are_not(spark):
    draw = random.Random(4)
    make = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    item, other = make(40), make(30)
    edited = [*item[:12], "new", *item[13:25], *item[27:]]
    docs = [" ".join(make(200) + item + make(50)), " ".join(make(20) + edited).upper(), ", ".join(make(9000) + other), " ".join(make(300) + item[:8]), None, ""]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, ""), (4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontamination.find_leaks(table, items).collect()}
    assert found.keys() == {(0, 1), (1, 1), (2, 2)} and found[0, 1] == 1 and 0.8 < found[1, 1] < 1
    assert decontamination.find_leaks(table, items.where("false")).collect() == []


def test_edited_items_in_much_of_the_corpus_are_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "HITS", 50)
    draw = random.Random(6)
    make = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    item = make(40)
    edited = [*item[:20], "new", *item[21:]]
    docs = [" ".join(make(30) + (edited if i % 3 == 0 else []) + make(30)) for i in range(900)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items).collect()
    assert {r.doc_id for r in found} == set(range(0, 900, 3))
    assert {r.share for r in found} == {38 / 40}


def best_share(item, text):
    """Smith-Waterman score over the item's length, cell by cell: match 1, mismatch and gap -1."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        here = [0]
        for i, other in enumerate(text):
            here.append(max(0, above[i] + (1 if word == other else -1), above[i + 1] - 1, here[i] - 1))
        above, best = here, max(best, *here)
    return best / len(item)


def test_leaks_equal_a_full_alignment_of_every_pair(spark):
    draw = random.Random(9)
    make = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    items = [make(n) for n in (200, 120, 60, 30, 12, 5, 4, 3, 2, 1)]
    texts = []
    for i in range(240):
        item = list(draw.choice(items))
        for _ in range(draw.randrange(5)):  # insertions, cuts and changed words of any length
            at, size = draw.randrange(len(item) + 1), draw.randrange(1 + len(item) // 4)
            item[at : at + draw.choice([0, size])] = make(draw.choice([0, size]))
        texts.append(make(draw.randrange(80)) + item + make(draw.randrange(80)))
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            width = min(4, len(item))
            seeds = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)}
            if any(tuple(text[k : k + width]) in seeds for k in range(len(text))) and (share := best_share(item, text)) >= 0.5:
                expected[d, i] = share
    docs, tests = ([(i, " ".join(t)) for i, t in enumerate(x)] for x in (texts, items))
    leaks = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.share for r in leaks.collect()} == expected
    assert len(expected) > 200


def test_classifier_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "labels"))
    scored = quality_model.score_quality(docs, labels, 0.3).join(labels, "doc_id").where("held_out").collect()
    right = {q: [r.predicted == q for r in scored if r.quality == q] for q in (0, 1)}
    assert sum(right[0]) > 0.85 * len(right[0]) and sum(right[1]) > 0.98 * len(right[1])


def test_classifier_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.doc_id, r.score) for r in quality_model.score_quality(docs, labels, 0.3).collect()} == {(1, 0.5), (2, 0.5), (3, 0.5)}


def test_page_layout():
    page = """<title>no</title><script>var a = "</p>";</script><p>One <b>two</b>\n three<p hidden>gone<p>four<br>five
      <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>x &amp; y<td>10</table><pre>k  l\n m</pre><!-- no -->end"""
    expected = "One two three\n\nfour\nfive\n\n- a\n- b\n\n1. c\n\nName   N\nx & y  10\n\nk  l\n m\n\nend"
    assert html_text.render(html_text.build_tree(page)) == expected


def page_text(page):
    return html_text.render(html_text.build_tree(page))


def test_visible_text_stays():
    assert page_text("<head><meta charset=utf-8><title>no</title><noscript><img></noscript><style>no</style><p>One<p>two") == "One\n\ntwo"
    assert page_text("<head><title>no</title> One <b>two</b>") == "One two"
    seen = ['title="The hidden truth"', 'class="nav hidden md:flex"', 'aria-hidden="true"', "data-x='a style=\"display:none\"'", 'style="color:red"']
    assert page_text("".join(f"<p {x}>{i}" for i, x in enumerate(seen))) == "0\n\n1\n\n2\n\n3\n\n4"
    unseen = ["hidden", 'class=a HIDDEN=""', "style='color:red; Display : none !important'", "style=visibility:hidden", 'id="a"hidden']
    assert page_text("".join(f"<p {x}>{i}" for i, x in enumerate(unseen))) == ""


def test_all_text_of_a_table_stays():
    assert page_text("<table><tr><form><td>a<td>b</form></tr><tbody><td>ccc<td>d<tr><td>e</table>") == "a    b\nccc  d\ne"
    loose = "<table><caption>Name<tr>one <b>two</b><td>a</td>three<td>b</tr>four<tbody>five<tr hidden><td>no</table>end"
    assert page_text(loose) == "a  b\nName\none two\nthree\nfour\nfive\n\nend"
    assert page_text("<table><colgroup><col><tr><td>a</table><td>b") == "a\n\nb"


def test_an_end_tag_ends_one_element():
    assert page_text("<table><tr><td><table><tr><td>in</table></td><td>b<tr><td>c<td>d</table>") == "in  b\nc   d"
    assert page_text("<ol><li>a<ol><li>b</ol><li>c</ol>") == "1. a\n\n1. b\n\n2. c"
    assert page_text("<div hidden>no<div>no</div>no</div>yes") == "yes"


def test_quotes_count_only_around_values():
    assert page_text("<p title=don't>lost</p><p>it's kept</p>") == "lost\n\nit's kept"
    assert page_text('<p class="a"">one</p><p title = "a>b" id=\'c>d\' hidden>no</p><a " \' ">two</a>') == "one\n\ntwo"
    assert page_text("a<!-->b<!-- > -- -->c<!doctype x>d</ >e<3<p") == "abcde<3"


def test_time_grows_with_the_page():
    """Pages that are hard on a parser: each takes well under a second at this size."""
    n = 40_000
    nested = "<table><tr><td>a" * 600
    assert page_text(nested + "</table>" * 600).split() == ["a"] * 600
    began = time.process_time()
    hard = ["<a " + "\"'" * n, "<p>" + "<a \"" * n, "<b>" * n + "<li>x" * n, "<table><tr>" + "<b>" * n + "<td>x" * n, "<i>" * n + "</b>" * n, "<" * n, "<!--" * n]
    sizes = [len(page_text(page).split()) for page in hard]
    assert sizes[2] == 2 * n and sizes[3] == n and time.process_time() - began < 20


class PlainText(HTMLParser):
    """Words outside of hidden elements, by the standard library's parser; for pages with all end tags."""

    def __init__(self):
        super().__init__()
        self.open, self.words = [], []

    def handle_starttag(self, tag, attrs):
        if tag not in html_text.VOID:
            self.open.append((tag, tag in html_text.UNSEEN or "hidden" in dict(attrs)))

    def handle_endtag(self, tag):
        while self.open and self.open.pop()[0] != tag:
            pass

    def handle_data(self, data):
        if not any(hidden for _, hidden in self.open):
            self.words += data.split()


def test_all_words_of_random_pages_stay_in_order():
    draw, tags = random.Random(1), "div p b span ul li table tr td h1 section script".split()
    inside = {"ul": ["li"], "table": ["tr"], "tr": ["td"]}

    def element(depth):
        def grow(tag, depth):
            allowed = inside.get(tag, [x for x in tags if x not in ("li", "tr", "td")] if tag not in ("p", "b", "span", "h1") else ["b", "span"])
            parts = [] if tag in inside else [f"w{draw.randrange(999)} "]
            for _ in range(draw.randrange(1, 4) if depth and tag != "script" else 0):
                parts += [grow(draw.choice(allowed), depth - 1)] + ([] if tag in inside else [f" v{draw.randrange(999)} &amp; "])
            return f"<{tag}{draw.choice(['', '', ' hidden', ' title=it&#39;s'])}>{''.join(parts)}</{tag}>"
        return grow("div", depth)

    for _ in range(300):
        page, plain = element(5), PlainText()
        plain.feed(page)
        assert [x for x in page_text(page).split() if x != "-"] == plain.words, page


def test_pages_of_any_kind(spark):
    pages = [None, "", "plain", "<div>" * 3000 + "deep", "<p>a</b></p></p>b", "<table><tr></table>", "<textarea>x < y"]
    rows = spark.createDataFrame([(i, x, "t") for i, x in enumerate(pages)], "page_id long, html string, text string")
    assert [r.text for r in html_text.extract_text(rows).orderBy("page_id").collect()] == ["", "", "plain", "deep", "a\n\nb", "", "x < y"]


def test_conversations_that_longer_ones_contain_collapse(spark):
    # Invented chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
             (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (4, 1, "assistant", "no"), (5, 0, None, None), (None, 0, "user", "hi"),
             (6, 0, "user", "a<|im_end|>b")]
    table = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn long, role string, text string, length int")
    found = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in chat.format_conversations(table).collect()}
    hi = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n"
    assert found == {
        2: (2, 2, f"{hi}yes<|im_end|>\n"),
        4: (2, 1, f"{hi}no<|im_end|>\n"),
        5: (1, 1, "<|im_start|>unknown\n<|im_end|>\n"),
        6: (1, 1, "<|im_start|>user\na< |im_end| >b<|im_end|>\n"),
    }


def test_limits_are_the_same_in_every_run_and_near_the_exact_quantiles(spark):
    draw = random.Random(4)
    rows = [(i, "x" * 100, "en", None if i % 3 == 0 else "web", 60, 1000, draw.randrange(60), 0, 0, 5, draw.randrange(300)) for i in range(3000)]
    names = "doc_id long, text string, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long"
    table = spark.createDataFrame(rows, names)
    found = [{r.source: tuple(r)[2:] for r in quality_rules.adaptive_limits(x).collect()} for x in (table, table.repartition(7))]
    assert found[0] == found[1] and found[0].keys() == {None, "web"}
    for source, (symbols, capitals, lines) in found[0].items():
        for place, limit, slack in ((6, symbols, 0.02), (10, capitals, 0.05)):
            shares = sorted(r[place] / 1000 for r in rows if r[3] == source)
            low, middle = shares[-(-len(shares) // 10) - 1], shares[-(-len(shares) // 2) - 1]
            assert abs(limit - (middle + 6 * (middle - low) + slack)) < 0.08 * middle
        assert lines == 0.35
