"""Operators on embeddings and web addresses, against brute force and on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from formtally.llm import neighbours, urls, vector_duplicates
from formtally.llm.samples import drawn

NAN = float("nan")


def vectors(spark):
    """Random vectors with close groups, exact copies and rows that take no part."""
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((300, 16))
    rows[100:160] = rows[100] + 0.08 * draw.standard_normal((60, 16))
    rows[160:200] = rows[160]
    rows[200:230] = rows[200] + 0.3 * draw.standard_normal((30, 16))
    rows = rows.astype(np.float32)
    odd = [(900, None), (901, [0.0] * 16), (902, [NAN] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, []),
           (905, [float("inf")] * 16), (906, [1.0, 2.0])]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd,
                                  "vec_id bigint, embedding array<float>").withColumn("score", F.lit("clash"))
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return table, unit @ unit.T


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BUCKET_LIMIT", 20)
    table, cosines = vectors(spark)
    got = {r["vec_id"]: r for r in vector_duplicates.near_duplicates(table).collect()}
    linked = cosines >= 0.9
    label = np.arange(300)
    for _ in range(300):
        label = np.where(linked, label, 999).min(axis=1)
    n_links = np.array([got[i]["n_links"] for i in range(300)])
    assert (n_links <= linked.sum(axis=1) - 1).all()
    assert n_links.sum() >= 0.97 * (linked.sum() - 300)
    assert np.mean([got[i]["component_id"] == label[i] for i in range(300)]) > 0.98
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(900, 907))
    assert vector_duplicates.near_duplicates(table.limit(0)).collect() == []


def test_nearest_vectors(spark):
    table, cosines = vectors(spark)
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    by_query: dict = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(by_query) == list(range(0, 300, 20))
    for query, found in by_query.items():
        np.fill_diagonal(cosines, -2)
        want = np.lexsort((np.arange(300), -cosines[query].round(9)))[:5]
        assert len(found) == 5 and query not in dict(found)
        assert np.allclose([s for _, s in found], cosines[query][want])


def test_repeated_ids_still_get_their_neighbours(spark):
    draw = np.random.default_rng(12)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(40)]
    again = [(0, draw.standard_normal(8).tolist()) for _ in range(2)] + [(3, draw.standard_normal(8).tolist())] + rows[5:20]

    def found(of):
        table = spark.createDataFrame(of, "vec_id bigint, embedding array<double>")
        return sorted(map(tuple, neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()))

    smallest: dict = {}
    for i, vector in rows + again:
        smallest[i] = min(vector, smallest.get(i, vector))
    got = found(rows + again)
    assert got == found(list(smallest.items())) and [r[:2] for r in got] == [(q, n) for q in (0, 20) for n in range(1, 6)]


def test_trees_judge_addresses_without_a_rule(spark):
    # Made-up addresses: what is bad has long numbers and parameters, whatever the suffix.
    draw = np.random.default_rng(11)

    def address(bad, site):
        page = f"{draw.integers(10**9, 10**10)}?id={draw.integers(10**6)}&s=7" if bad else str(draw.choice(["about", "news", "contact"]))
        return f"https://{site}/{page}"

    rows = [(bad, address(bad, site)) for site in ("bad.com", "good.com", "bad.net", "good.net", "new.com", "new.net")
            for bad in ([site[0] == "b"] * 60 if site[0] != "n" else [True] * 30 + [False] * 50)]
    pages = spark.createDataFrame([(i, url) for i, (_, url) in enumerate(rows)], "page_id bigint, url string")
    rules = {"bad.com/": "block", "bad.net/": "block", "good.com/": "allow", "good.net/": "allow"}
    got = [(r["verdict"] == "block") == rows[r["page_id"]][0] for r in urls.judge(pages, rules).collect() if r["rule"] is None]
    assert len(got) == 160 and np.mean(got) > 0.9


def test_a_blocked_path_does_not_block_its_suffix(spark):
    # Made-up addresses of one kind; only one path has a rule.
    pages = [f"https://site{i % 9}.com/{part}/page-{i}" for i in range(120) for part in ("de", "en")]
    pages += [f"https://site{i % 9}.org/fr/page-{i}" for i in range(60)]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, url string")
    got = urls.judge(table, {"site1.com/de/": "block", "org/fr/": "allow"}).where("rule is null").collect()
    assert np.mean([r["verdict"] == "allow" for r in got]) > 0.9


def test_samples_are_bounded_and_even(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id < 30, 'rare', if(id < 50, null, 'common')) kind")
    by_kind = [r["kind"] for r in drawn(rows, 100, "id", of="kind").collect()]
    assert {k: by_kind.count(k) for k in set(by_kind)} == {"rare": 30, None: 20, "common": 100}
    one = drawn(rows, 100, "id")
    assert one.count() == 100 and one.columns == rows.columns
    assert {r["id"] for r in one.collect()} == {r["id"] for r in drawn(rows.repartition(7), 100, "id").collect()}
    assert drawn(rows.limit(0), 5, "id").count() == 0


def test_url_rules_and_trees(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "org/": "allow"}
    given = {1: ("HTTP://X.A.NET/en/1?q=1", "x.a.net", "/en/1", "a.net/en/"), 2: ("s://b.net/en/", "b.net", "/en/", "net/"),
             3: ("s://b.net", "b.net", "", None), 4: (None, "", "", None), 5: ("no address", "", "", None),
             6: ("s://anet/x#y", "anet", "/x", None), 7: ("s://É.org/é/?a=1&b=2", "É.org", "/é/", "org/"),
             8: ("s://ba.net/en/", "ba.net", "/en/", "net/"), 9: ("", "", "", None)}
    pages = spark.createDataFrame([(i, u[0], "x", 1) for i, u in given.items()],
                                  "page_id bigint, url string, host string, length int")
    got = {r["page_id"]: r for r in urls.judge(pages, rules).collect()}
    for i, (_, host, path, rule) in given.items():
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == (rules[rule] if rule else got[i]["verdict"]) and got[i]["verdict"] in ("block", "allow")
    assert urls.judge(pages.limit(0), rules).collect() == []
