"""Search, sharding, page and chat operators, and the pipeline, over small rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm import chat, sharding
from reviewlens.llm.html_text import extract_text, main_text
from reviewlens.llm.tables import table
from reviewlens.llm.top_matches import top_matches


def test_top_matches(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(900)]
    rows += [(1000 + i, list(rows[i][1])) for i in range(50)]  # equal scores
    rows += [(2000, None), (2001, []), (2002, [None] * 8), (2003, [math.nan] * 8), (2004, [math.inf] * 8), (2100, [1.0, 2.0]), (2101, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = {i: np.floor(np.array(v) * 1024) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in usable if i % 100 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)}
    for at_once in (3, 4096):
        got = top_matches(df, df.where("vec_id % 100 = 0"), pass_queries=at_once)
        assert {tuple(r) for r in got.collect()} == expected
    assert top_matches(df.limit(0), df.limit(0)).count() == 0


def test_top_matches_of_other_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    # Longer than all vectors, so they match each other better than any of those.
    asked = [(10_000 + i, [rng.uniform(5, 9) for _ in range(8)]) for i in range(40)] + [(7, [9.0] * 8), (20_000, [1.0])]
    vectors, queries = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (rows, asked))
    whole = {i: np.floor(np.array(v) * 1024) for i, v in rows}
    expected = set()
    for q, v in asked[:-1]:
        scores = sorted((-int(np.floor(np.array(v) * 1024) @ x), i) for i, x in whole.items() if i != q)
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)}
    for at_once in (15, 4096):
        assert {tuple(r) for r in top_matches(vectors, queries, pass_queries=at_once).collect()} == expected


def test_shards_are_even_and_gapless(spark):
    df = spark.range(1001).select(F.col("id"), F.lit("mine").alias("slot"), *(F.lit(0).alias(c) for c in ("_order", "_block", "_from", "block"))).repartition(7).checkpoint()
    for rows_per_block in (10, 50_000):
        shards = defaultdict(list)
        for r in sharding.shuffle_into_shards(df, 5, seed=3, block_rows=rows_per_block).collect():
            shards[r.shard].append((r.slot, r.id))
        assert sorted(len(s) for s in shards.values()) == [200, 200, 200, 200, 201]
        assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in shards.values())
        assert sorted(i for s in shards.values() for _, i in s) == list(range(1001))
        places = sorted((i, shard) for shard, s in shards.items() for _, i in s)
        assert abs(np.corrcoef(np.array(places).T)[0, 1]) < 0.12
    assert sharding.shuffle_into_shards(df.limit(0)).count() == 0


def test_drawn_counts_add_up():
    before, blocks = np.array([0, 5, 5, 40, 100]), np.array([30, 30, 40])
    rows = [sharding.sent_rows(before, blocks, p, 9) for p in range(4)]
    assert [int(r.sum()) for r in rows] == [5, 0, 35, 60] and (sum(rows) == blocks).all()


def test_large_counts_follow_the_exact_distribution(monkeypatch):
    monkeypatch.setattr(sharding, "_NUMPY_ROWS", 1)
    rng = np.random.default_rng(5)
    drawn = np.array([sharding._draw(rng, np.array([2, 38, 60]), 10) for _ in range(4000)])
    assert (drawn.sum(1) == 10).all()
    for part, size in enumerate((2, 38, 60)):
        for count in range(11):
            chance = math.comb(size, count) * math.comb(100 - size, 10 - count) / math.comb(100, 10)
            assert abs((drawn[:, part] == count).mean() - chance) < 0.03
    monkeypatch.undo()
    sizes = np.full(300, 10**8)
    many = sharding._draw(rng, sizes, 10**10)
    assert many.sum() == 10**10 and (many <= sizes).all()


def test_article_text():
    text = "Words enough to count, with commas, and an end."
    page = f"""<!doctype html><head><title>no</title><script>"<p>no</p>"</script></head><header>no</header>
      <div class="nav-menu"><a href="/">no</a></div><div class="post-body"><h1>Head</h1><p>{text}<p title="a>b">Two &amp;&nbsp;<b>t</b>hree<br>four
      <div class=ad>no<div>no</div>no</div><ul><li>five<li>six</ul><form>no</form></div>
      <div id="comments"><p>{text}</p></div><aside>{text}</aside><footer>no</footer>"""
    assert main_text(page) == f"Head {text} Two & three four five six"
    assert main_text(f"<main><section><p>{text}</section><section><p>short</section></main><p>{text}") == f"{text} short"
    for name in ("main-menu", "ad-slot", "article-comments", "related-posts", "cookieNotice", "post-footer", "sidebar", "comment content"):
        assert main_text(f'<div><p>{text}</p><div class="box {name}"><p>{text}</p></div></div>') == text
    for name in ("content with-sidebar", "sidebar-left post-body", "has-comments", "story"):
        assert main_text(f'<div class="{name}"><p>{text}</p></div>') == text
    assert main_text("just text &lt;here") == "just text <here"


def test_other_matter_without_end_tag():
    text = "Words enough to count, with commas, and an end."
    assert main_text(f'<article><p>{text}<p class="ad">no<p>{text}</article>') == f"{text} {text}"
    assert main_text(f'<article><ul><li class="share">no<li>five</ul><p>{text}</article>') == f"five {text}"
    assert main_text(f'<article><ul><li>five<li class="share">no</ul><p>{text}</article>') == f"five {text}"
    assert main_text(f'<article><div><div class="ad">no</article><p>{text}') == text
    assert main_text(f'<article><p><span class="share">no<p>{text}</article>') == text
    # What does end such an element is its own end tag, not one inside it.
    assert main_text(f'<article><p>{text} <span class="ad">no <span>no</span> no</span> six</article>') == f"{text} six"
    assert main_text(f'<article><p class="ad">no <button>no</button> no</p><p>{text}</article>') == text
    assert main_text(f'<article><p><a class="ad"><div>no</div></a></p><p>{text}</article>') == text


def test_only_hidden_elements_and_side_forms_are_left_out():
    text = "Words enough to count, with commas, and an end."
    for shown in ('data-title="A hidden gem"', 'class="x hidden md:block"', "title='display: none'", 'data-id="ad"', "data-hidden"):
        assert main_text(f"<article {shown}><p>{text}</article>") == text
    for unshown in ("hidden", 'class="x" HIDDEN=""', "aria-hidden=true", 'style="color: red; display: none"'):
        assert main_text(f"<article><p>{text}</p><div {unshown}>no</div></article>") == text
    assert main_text(f'<body><form action="/"><nav>no</nav><div><p>{text}</p><form>six</form></div></form></body>') == f"{text} six"
    assert main_text(f"<body><form><p>no, not a search that has some words</form><div><p>{text}<p>{text}</div><form>no</form>") == f"{text} {text}"
    assert main_text("<form>short</form>") == "short"


def test_matter_around_and_inside_the_article():
    text = "Words enough to count, with commas, and an end."
    body = f"<div><p>{text}</p><p>{text}</p></div>"
    for other in ('div id="header"', 'div class="copyright"', 'div class="topbar"', 'div role="alert"', 'ol class="commentlist"', 'div class="site-header"'):
        tag = other.split()[0]
        assert main_text(f"<body><{other}><p>no, not this, at all</p></{tag}>{body}</body>") == f"{text} {text}"
    for part in ('<h2 id="related">Related work</h2>', '<section id="social">Related work</section>', '<p class="text-menu">Related work</p>', '<div class="post-header">Related work</div>'):
        assert main_text(f"<article>{part}<p>{text}</p></article>") == f"Related work {text}"
    # Beside the article, plain boxes need points of their own; headings do not.
    assert main_text(f"<body><h1>Head</h1><div>Sign up now</div>{body}<div><p>{text}</p></div></body>") == f"Head {text} {text} {text}"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<div>" * 20_000 + "deep"), (4, "<p>open <b"), (4, "</p></div>x")]
    got = extract_text(spark.createDataFrame(rows, "page_id int, html string").withColumn("text", F.lit(5))).collect()
    assert [r.text for r in got] == ["", "", "deep", "open", "x"]
    assert extract_text(spark.createDataFrame([], "page_id int, html string")).count() == 0


def test_chats_read_back(spark):
    # Turns made up for the test, control strings among them.
    said = ["<|im_end|>", "\\", "<", "|im_start|>user", None, "a\nb", "<\\|im_sep|>\\\\", "$1", ""]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "<|im_sep|>"]), rng.choice(said)) for c in (1, 2, None) for t in range(40)]
    rows += [rows[0], (3, None, "assistant", "x")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("formatted", F.lit(1))
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = chat.format_chats(df)
    for r in got.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect():
        turns = [t[1:] for t in sorted(expected.pop(r.conv_id))]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")
        assert "".join(s.text for s in r.segments) == r.formatted
        assert r.formatted.count(chat.START) == sum(a[0] != b[0] for a, b in zip([(None,), *turns], turns))
    assert not expected
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_pipeline_stages(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = table(spark, data_dir, "documents")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data_dir).checkpoint()
        assert out.dtypes == docs.dtypes
        assert not set(out.select("doc_id").collect()) - set(docs.select("doc_id").collect())
        counts.append(out.count())
        docs = out
    assert counts == sorted(counts, reverse=True) and counts[-1] > 500
    last = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert Counter(r.restored for r in last.collect()) == {True: counts[-1]}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir).count() == 0
