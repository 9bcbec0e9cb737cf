"""Language model, toxicity scores and main text, against plain loops, held-out accuracy and built pages."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import numpy as np
import pytest

from rankfold.llm import elias_fano, language_model, main_text, toxicity


@pytest.mark.parametrize("n, top", [(1, 5), (2, 2**62), (5000, 6000), (5000, 2**62), (3000, 2**40)])
def test_keys_are_found_where_they_are(n, top):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, top, n))
    shard = elias_fano.Shard(elias_fano.pack_shard(keys, keys * 3), "<i8")
    assert np.array_equal(shard.find(keys), np.arange(len(keys))) and np.array_equal(shard.values, keys * 3)
    others = np.setdiff1d(np.concatenate((keys + 1, keys - 1, rng.integers(0, 2**62, 500))), keys)
    assert (shard.find(others) == -1).all()
    assert np.array_equal(shard.smaller(others), np.searchsorted(keys, others)) and np.array_equal(shard.smaller(keys), np.arange(len(keys)))


def test_packed_counts_are_exact_or_close():
    small, large = np.arange(1, 2**15 + 1), np.unique(np.logspace(4.6, 13, 999).astype(np.int64))
    assert np.array_equal(language_model.unpack_counts(language_model.pack_counts(small).astype("<u2")), small)
    assert language_model.unpack_counts(language_model.pack_counts(large).astype("<u2")) == pytest.approx(large, rel=4e-4)


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores_equal_a_plain_model(spark):
    rng = np.random.default_rng(8)
    texts = [None, "", "É É é", "A b\tC"] + [" ".join(rng.choice(list("abcdefgXYZ"), rng.integers(0, 60))) for _ in range(80)]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, language_model.learn_language(docs.where("doc_id % 2 = 0"))).collect()}
    single, pairs, triples = Counter(), Counter(), Counter()
    for i, t, _ in rows[::2]:
        seen = [None, *words(t)]
        single.update(seen[1:])
        pairs.update(zip(seen, seen[1:]))
        triples.update(zip(zip(seen, seen[1:]), seen[2:]))
    total, size = sum(single.values()), len(single)
    chance = lambda w: (single[w] + 0.1) / (total + 0.1 * (size + 1))

    def after(counts, context, word, shorter):
        followers = [n for (a, _), n in counts.items() if a == context]
        return (max(counts[context, word] - 0.75, 0) + 0.75 * len(followers) * shorter) / sum(followers) if followers else shorter

    assert 1 in pairs.values() and 1 in triples.values()
    for i, t, _ in rows:
        seen = words(t)
        by_pair = [after(pairs, u, w, chance(w)) for u, w in zip([None, *seen], seen)]
        want = math.log10(by_pair[0]) + sum(
            math.log10(after(triples, c, w, p)) for c, w, p in zip(zip([None, *seen], seen), seen[1:], by_pair[1:])
        )
        r = got[i]
        assert (r["n_tokens"], r["n_known"]) == (len(seen), sum(single[w] > 0 for w in seen))
        assert r["base_score"] == pytest.approx(sum(math.log10(chance(w)) for w in seen), abs=1e-9)
        assert r["score"] == pytest.approx(want, abs=1e-9)


def test_without_texts_every_word_is_unseen(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score_texts(docs, language_model.learn_language(docs.limit(0))).first()
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)


def test_toxic_texts_are_found_in_held_out_rows(spark):
    rng = np.random.default_rng(9)
    vocabulary = ["".join(rng.choice(list("aeinrst"), rng.integers(2, 9))) for _ in range(500)]
    insults = ["grumblefoot", "wobblehead", "zonkbrain"]  # made up for the test
    rows = []
    for i in range(800):
        text = list(rng.choice(vocabulary, 60))
        if i % 5 == 0:
            for _ in range(3):
                text[rng.integers(0, 60)] = str(rng.choice(insults))
        rows.append((i, " ".join(text), 1.0, int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(900, None, 1.0), (901, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(950, None)], "doc_id long, toxic int")
    got = toxicity.score_texts(docs, toxicity.learn_toxicity(docs, labels.where("doc_id < 500"))).collect()
    assert len(got) == 802
    right = [r["predicted"] == (r["doc_id"] % 5 == 0) for r in got if 500 <= r["doc_id"] < 900]
    assert np.mean(right) > 0.97
    assert all(r["predicted"] == 0 and 0 <= r["score"] <= 1 for r in got if r["doc_id"] >= 900)
    assert toxicity.learn_toxicity(docs, labels.limit(0)) is None
    assert toxicity.score_texts(docs, None).where("predicted = 0").count() == 802


LONG = "The old mill by the river is one of the places that everybody in the town knows and that nobody has a reason to visit."


def test_main_text_of_pages():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies on the site and that is all of it, as you know very well by now, do you not?</div>
    <article><h1>The&nbsp;mill</h1><p>{LONG}<br>And &lt;more&gt;  of\n it.<p>Short.</p><script>var a = "</p>";</script></article>
    <div id="comments"><p>{LONG}</p></div><form>{LONG}</form><footer>&copy; 2020</footer></body></html>"""
    assert main_text.extract_text(page) == f"The mill\n{LONG} And <more> of it.\nShort."
    plain = f"<div><a href=x>One link</a></div><div>Stray</div><div><a href=y>Two links</a></div><div>Title</div><div>{LONG}</div><div>End</div>"
    assert main_text.extract_text(plain) == f"Title\n{LONG}\nEnd"
    assert [main_text.extract_text(x) for x in (None, "", "<", "<p></p>", "</div></div><br><br>")][:2] == ["", ""]


@pytest.mark.parametrize("page", [
    "<article class='post has-sidebar'><p>{}</p></article>", "<div class='no-sidebar'><p>{}</p></div>", "<div class='menu-closed'><p>{}</p></div>",
    "<div class='sidebar'><div id='menu'><main><p>{}</p></main></div></div>", "<article class='related'><p>{}</p></article>",
])
def test_layout_names_do_not_hide_the_article(page):
    assert main_text.extract_text(page.format(LONG)) == LONG


@pytest.mark.parametrize("name", ["sidebar", "x share-buttons", "site-footer", "related_posts", "cookie-notice"])
def test_named_surroundings_are_dropped(name):
    assert main_text.extract_text(f"<div class='{name}'><div>{LONG}</div></div><p>{LONG}</p><div id='{name}'>{LONG}") == LONG
    assert main_text.extract_text(f"<article><p>{LONG}</p></article><div id='{name}'><article>{LONG}</article></div>") == LONG


@pytest.mark.parametrize("text", [
    "Старая мельница у реки — одно из тех мест, о которых знает весь город и которые никто не посещает без причины.",
    "Vana veski jõe ääres kuulub paikade hulka, mida kogu linn tunneb, kuid kuhu keegi ilma põhjuseta kunagi ei lähe.",
])
def test_articles_in_other_languages_are_found(text):
    link = "<p><a href=x>" + text + "</a></p>"
    assert main_text.extract_text(f"<div>{link}</div><div>{text}</div>") == text
    assert main_text.extract_text(f"<article><p>{text}</p>{link}<p>{text}</p></article>") == f"{text}\n{text}"
    assert main_text.extract_text(f"<p>{LONG} {LONG}</p>{link}<p>{'keyword ' * 12}</p>{link}") == f"{LONG} {LONG}"


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (1, "u", f"<p>{LONG}</p>", 1), (2, None, "", 1)], "page_id long, url string, html string, text int")
    assert sorted((r["page_id"], r["text"]) for r in main_text.extract_pages(pages).collect()) == [(1, ""), (1, LONG), (2, "")]


ARTICLE = "<p>" + "It was the best of times and it was the worst of times, as the story has it, for all of us. " * 6 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form><input type=hidden name=state><div>{ARTICLE}</div><input name=search></form></body>",
        f"<body><form><input name=q><article>{ARTICLE}</article></form></body>",
        f"<body><nav><ul><li><a href=/>Home</a></ul><article>{ARTICLE}</article></body>",
        f"<body><select><option>English<option>German<div>{ARTICLE}</div></body>",
    ],
)
def test_wrapping_forms_and_unclosed_menus_do_not_hide_the_article(page):
    assert main_text.extract_text(page).startswith("It was the best of times") and "Home" not in main_text.extract_text(page)


def test_forms_of_fields_are_dropped():
    form = "<form><p>Write to us and we will be in touch with you as soon as we can, on any day of the week.</p><input name=a><textarea></textarea></form>"
    assert "Write to us" not in main_text.extract_text(f"<body>{form}<div>{ARTICLE}</div></body>")


def test_broken_markup_takes_time_in_proportion_to_its_length():
    """A made-up page that ends in a megabyte of tags without an end."""
    start = time.process_time()
    assert main_text.extract_text(f"<body>{ARTICLE}" + "<p " * 350_000).startswith("It was the best")
    assert time.process_time() - start < 20
