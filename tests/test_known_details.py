"""Documents landed again replace what is known of their films; keywords equal a plain count."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import regex

from marquee.plans.known_details import film_keywords, keywords, refreshed_details, write_refreshed_details
from marquee.schemas import BRONZE_DETAILS, DETAIL_DOCS
from marquee.sources.tables import load
from tests.compare import normalize


def film(movie_id, title, genres=()):
    return (movie_id, title, None, None, list(genres), None, None, [], None, [], None)


def landed(name, day, **body):
    return (name, json.dumps(body), datetime(2024, 1, day))


def test_newest_file_replaces_all_rows_of_its_film(spark, scratch):
    bronze = spark.createDataFrame([film(1, "old"), film(2, "same", [(1, None), None]), film(3, "twice"), film(3, "twice"), film(None, "no id"),
                                    film(None, "no id"), film(6, "kept")], BRONZE_DETAILS)
    docs = spark.createDataFrame([
        landed("movie_1.json", 1, id=1, title="first"), landed("movie_1_b.json", 3, id=1), landed("movie_1_a.json", 3, id=1, title="a"),
        landed("movie_2.json", 1, id=2, title="same", genres=[{"id": 1}, 5]), landed("movie_3.json", 1, id=3, title="twice"),
        landed("movie_4.json", 1, id=4, title="unknown"), landed("movie_5.json", 1, title="no id"), landed("movie_6.txt", 1, id=6),
        ("movie_6.json", "{", datetime(2024, 1, 9))], DETAIL_DOCS)
    want = [film(1, None), film(3, "twice")]
    assert normalize(refreshed_details(docs, bronze).collect()) == normalize(want)
    bronze.write.parquet(f"{scratch}/bronze")
    docs.write.parquet(f"{scratch}/docs")
    assert normalize(write_refreshed_details(spark, f"{scratch}/docs", f"{scratch}/bronze").collect()) == normalize(want)
    stored = spark.read.schema(BRONZE_DETAILS).parquet(f"{scratch}/bronze")
    kept = [film(2, "same", [(1, None), None]), film(None, "no id"), film(None, "no id"), film(6, "kept")]
    assert normalize(stored.collect()) == normalize(want + kept)
    assert write_refreshed_details(spark, f"{scratch}/docs", f"{scratch}/bronze").isEmpty()


def plain_keywords(texts):
    uses = {f: Counter(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t or "")) for f, t in texts.items()}
    uses = {f: c for f, c in uses.items() if c}
    films = Counter(w for c in uses.values() for w in c)
    out = []
    for f, c in uses.items():
        # Twelve digits tell apart all scores but those that rounding alone separates.
        scores = sorted((-float(f"{n * math.log(len(uses) / films[w]):.12g}"), w) for w, n in c.items() if films[w] < len(uses))
        out += [(f, k, w, -s) for k, (s, w) in enumerate(scores[:10], 1)]
    return out


def test_keywords_of_stored_films(spark, sf001):
    newest = defaultdict(lambda: (datetime.min, "", None))
    for r in load(spark, sf001, "detail_docs").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if r.file_name.endswith(".json") and regex.match(r"[^_]*_[+-]?\d+[_.]", r.file_name) and isinstance(body, dict) and type(body.get("id")) is int:
            text = body.get("overview")
            newest[body["id"]] = max(newest[body["id"]], (r.landed_at, r.file_name, text if isinstance(text, str) else ""))
    got = film_keywords(spark, sf001).collect()
    assert got and normalize(got) == normalize(plain_keywords({f: t for f, (_, _, t) in newest.items()}))


def test_keywords_of_odd_texts(spark):
    texts = {1: "The the THE río río 42", 2: "the río, the sea; the sea", 3: None, 4: "...", 5: "the ab ac ad", 6: "the हिन्दी " + "long " * 5000}
    got = keywords(spark.createDataFrame(list(texts.items()), "movie_id long, overview string")).collect()
    assert normalize(got) == normalize(plain_keywords(texts))
    # With 16 films, a word of 4 films used once ties with a word of 8 films used twice.
    texts = {i: " ".join(["zz"] * (i < 4) + ["aa", "aa"] * (i < 8) + [f"w{i % 2}"]) for i in range(16)}
    got = keywords(spark.createDataFrame(list(texts.items()), "movie_id long, overview string")).where("movie_id = 0").orderBy("rank").collect()
    assert [r.keyword for r in got] == ["aa", "zz", "w0"]
