"""Quality measures equal a plain Python count; learned cutoffs keep their guarantee."""

from __future__ import annotations

import math
import random
import re

from marquee.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    spots = {}
    for i in range(len(words) - 2):
        spots.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {i + k for s in spots.values() if len(s) > 1 for i in s for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "x y z x y z", "é|é é|é é|é é|é", "q\n\nq\nq r\n q",
             "ab c ab c a bc", "one\x0btwo\x0cthree\xa0four 😀😀 #1", "w " * 3000]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, words long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.rate_documents(docs, labels).collect()}
    for i, t in enumerate(texts):
        r, want = got[i], plain(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)  # no labels, so no learned cutoff


def test_a_long_text_has_no_false_repeats(spark):
    # Made-up text: the hashes of its first and last three words differ, but only in the highest 20 bits.
    text = "a29289 b c " + "w " * 2**19 + "a6203776 b c"
    docs = spark.createDataFrame([(text,)], "text string")
    assert quality.with_measures(docs, "m").first().m.n_repeat_words == 2**19


def test_cutoffs_reject_junk_and_few_good_documents(spark):
    # Made-up documents: good ones with few marks, junk ones with a mark after every word.
    rng = random.Random(4)
    rows = []
    for i in range(6000):
        end = "!! " if i % 10 == 0 else " "
        rows.append((i, end.join(f"{rng.randrange(10**6)}" for _ in range(60)), "de" if i < 5900 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(5900)] + [(1, None), (10**9, 1)],
                                   "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()}
    assert not any(i % 10 == 0 for i in kept if i < 5900)
    assert sum(i % 10 != 0 for i in kept if i < 5900) >= 0.98 * 5310
    assert {i for i in kept if i >= 5900} == set(range(5900, 6000))  # no label for the NULL language


def rank(n, strata):
    """Which of the ``n`` largest values is the cutoff, by adding up the binomial distribution in logarithms."""
    share, risk, total, x = 0.02, 0.05 / strata, 0.0, 0
    while total + (p := math.exp(math.lgamma(n + 1) - math.lgamma(x + 1) - math.lgamma(n - x + 1)
                                 + x * math.log(share) + (n - x) * math.log1p(-share))) <= risk:
        total, x = total + p, x + 1
    return x


def test_cutoff_is_the_exact_binomial_order_statistic(spark):
    n, rows = 4000, []
    for i in range(n):  # made-up measures
        rows.append((i, "en", (100, 400, i, i, i, 10, 0, 0)))
    measured = spark.createDataFrame(rows, "doc_id long, lang string, m struct<n_words:long,word_chars:long,"
                                     "n_symbols:long,n_marks:long,n_capitals:long,n_lines:long,n_dup_lines:long,n_repeat_words:long>")
    labels = spark.createDataFrame([(i, 1) for i in range(n)], "doc_id long, quality int")
    cut = quality.learn_cutoffs(measured, labels, "m").first()
    share, risk, total, x = 0.02, 0.05, 0.0, 0
    while total + (p := math.comb(n, x) * share**x * (1 - share)**(n - x)) <= risk:
        total, x = total + p, x + 1
    assert x > 1 and math.isclose(cut.cutoff, (n - x) / 100 / 0.1)


def test_every_label_counts_for_a_rare_language(spark):
    # Made-up measures: a common language with 120,000 good documents and a rare one with 400.
    measured = spark.range(120_400).selectExpr("id as doc_id", "if(id < 400, 'de', 'en') as lang", """named_struct(
        'n_words', 100L, 'word_chars', 400L, 'n_symbols', id, 'n_marks', id, 'n_capitals', id,
        'n_lines', 10L, 'n_dup_lines', 0L, 'n_repeat_words', 0L) as m""")
    labels = measured.selectExpr("doc_id", "1 as quality")
    cuts = {r.stratum: round(r.cutoff * 10) for r in quality.learn_cutoffs(measured, labels, "m").collect()}
    assert cuts == {"de": 400 - rank(400, 2), "en": 120_400 - rank(120_000, 2)}


def test_few_labels_are_enough_to_reject_junk(spark):
    # Made-up measures: in each of four languages 250 good documents and 30 poor ones, each far off in one measure only.
    rows = []
    for i in range(4 * 280):
        poor, off = i % 280 < 30, i % 3
        rows.append((i, "abcd"[i // 280], int(not poor), (
            100, 400, 90 if poor and off == 0 else i % 5, 300 if poor and off == 1 else 10 + i % 7,
            300 if poor and off == 2 else i % 11, 10, 0, 0)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, quality int, m struct<n_words:long,word_chars:long,"
                                 "n_symbols:long,n_marks:long,n_capitals:long,n_lines:long,n_dup_lines:long,n_repeat_words:long>")
    cuts = quality.learn_cutoffs(docs.drop("quality"), docs.select("doc_id", "quality"), "m")
    judged = quality.judge(docs, cuts, "m", "kept").collect()
    assert len(judged) == len(rows) and not any(r.kept for r in judged if not r.quality)
    assert all(sum(r.kept for r in judged if r.quality and r.lang == k) >= 0.98 * 250 for k in "abcd")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.rate_documents(docs, labels).collect() == []
    assert quality.keep_good_documents(docs, labels).columns == docs.columns
