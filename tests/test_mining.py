"""Sketches, sampling, text mining, communities and models against exact or brute-force answers."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np

from starboard.operators import cleaning, graph, models, text_mining
from starboard.plans import mining, review_sql
from starboard.plans.review_sql import BY_PRODUCT_CTE, CLEAN_REVIEWS_CTE
from starboard.sources.tables import read_reviews
from tests.oracle import assert_same_rows, duck


def _clean_sql(data_dir, select):
    return duck(data_dir).execute(f"WITH {CLEAN_REVIEWS_CTE} {select}").fetchall()


def test_approx_distinct_reviewers_within_bounds(spark, sf_mid):
    exact = dict(_clean_sql(sf_mid, "SELECT strftime(review_date, '%Y-%m'), count(DISTINCT customer_id) FROM clean GROUP BY 1"))
    got = {r["period"]: r["reviewers"] for r in mining.approx_distinct_reviewers_by_month(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for period, n in exact.items():
        if n < 100:
            assert got[period] == n
        else:
            assert abs(got[period] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf_mid):
    rows = _clean_sql(
        sf_mid,
        "SELECT product_category, len(list_filter(regexp_split_to_array(review_body, '[ \t\n\r]+'), "
        "lambda w: w <> '')) FROM (SELECT DISTINCT * FROM clean) WHERE review_body IS NOT NULL",
    )
    by_cat = defaultdict(list)
    for cat, words in rows:
        by_cat[cat].append(words)
    got = {r["product_category"]: r for r in mining.approx_review_length_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["rows"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[cat][col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, sf_mid):
    counts = dict(_clean_sql(sf_mid, "SELECT product_id, count(*) FROM clean GROUP BY 1"))
    total = sum(counts.values())
    got = {r["product_id"]: r["est_count"] for r in mining.approx_heavy_hitter_products(spark, sf_mid).collect()}
    for p, c in counts.items():
        if c >= 0.005 * total:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.004 * total
        assert abs(est - counts[p]) <= 0.001 * total


def test_sample_is_repeatable_and_stratified(spark, sf_mid):
    first = mining.sample_reviews_by_rating(spark, sf_mid)
    second = mining.sample_reviews_by_rating(spark, sf_mid)
    a, b = Counter(map(tuple, first.collect())), Counter(map(tuple, second.collect()))
    assert a == b
    per_rating = dict(_clean_sql(sf_mid, "SELECT star_rating, count(*) FROM clean GROUP BY 1"))
    got = Counter(r[3] for r in a.elements())
    for rating in range(1, 6):
        n = per_rating.get(rating, 0)
        slack = max(4 * math.sqrt(n * 0.01 * 0.99), 3)
        assert abs(got.get(rating, 0) - 0.01 * n) <= slack
    assert set(got) <= {1, 2, 3, 4, 5}


def test_word_counts_match_sql(spark, sf_mid):
    rows = _clean_sql(
        sf_mid,
        r"""SELECT star_rating, word, count(*) FROM (
              SELECT star_rating, unnest(regexp_extract_all(lower(review_body), '[\p{L}\p{N}]+')) AS word
              FROM (SELECT DISTINCT * FROM clean) WHERE star_rating BETWEEN 1 AND 5)
            GROUP BY 1, 2""",
    )
    by_rating = defaultdict(list)
    for rating, word, n in rows:
        by_rating[rating].append((-n, word))
    want = set()
    for rating, items in by_rating.items():
        for rank, (neg, word) in enumerate(sorted(items)[:20], start=1):
            want.add((rating, rank, word, -neg))
    got = {tuple(r) for r in mining.review_word_counts_by_rating(spark, sf_mid).collect()}
    assert got == want


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_all_pairs(spark, sf_small):
    # Made-up reviews: a 12-word text, a copy with one more word, one with a changed word,
    # an unrelated text, and a review too short to be a candidate.
    base = "the lamp arrived quickly and works well in my small reading room"
    extra = [
        ("XA", base),
        ("XB", base + " today"),
        ("XC", base.replace("small", "large")),
        ("XD", "completely different words about a kitchen blender that broke after one week"),
        ("XE", "too short"),
        ("XF", "good " * 12),
        ("XG", "good " * 15),
    ]
    staged = read_reviews(spark, sf_small)
    made = spark.createDataFrame(extra, "review_id string, review_body string")
    rows = staged.select("review_id", "review_body").unionByName(made)
    got = {
        (r["review_id_a"], r["review_id_b"]): r["similarity"]
        for r in text_mining.near_duplicate_reviews(rows).collect()
    }
    docs = defaultdict(set)
    for rid, body in rows.collect():
        if rid is None or body is None:
            continue
        words = [w for w in re.split("[ \t\n\r]+", body.lower()) if w]
        if len(words) >= 10:
            docs[rid].add(frozenset(words))
    ids = sorted(docs)
    want = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            s = max(_jaccard(x, y) for x in docs[a] for y in docs[b])
            if s >= 0.9:
                want[(a, b)] = s
    assert ("XA", "XB") in got and ("XF", "XG") in got
    assert all(s >= 0.8 for s in got.values())
    found = sum(1 for k in want if k in got)
    assert found >= 0.95 * len(want)
    for k, s in got.items():
        a, b = k
        exact = max(_jaccard(x, y) for x in docs[a] for y in docs[b])
        assert abs(s - exact) < 1e-9


def test_components_match_union_find(spark, sf_mid):
    edges = _clean_sql(sf_mid, "SELECT DISTINCT customer_id, product_id FROM clean WHERE customer_id IS NOT NULL")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in edges:
        parent[find(("c", c))] = find(("p", p))
    members = defaultdict(list)
    for c, _ in edges:
        members[find(("c", c))].append(c)
    want = {}
    for group in members.values():
        ids = set(group)
        for c in ids:
            want[c] = (min(ids), len(ids))
    got = {r["customer_id"]: (r["component"], r["component_customers"])
           for r in mining.reviewer_product_components(spark, sf_mid).collect()}
    assert got == want


def test_bias_scores_solve_the_normal_equations(spark, sf_small):
    con = duck(sf_small)
    ratings = con.execute(
        f"WITH {CLEAN_REVIEWS_CTE}, {BY_PRODUCT_CTE} SELECT customer_id, product_id, star_rating "
        "FROM rbp WHERE star_rating BETWEEN 1 AND 5 AND customer_id IS NOT NULL"
    ).fetchall()
    customers = sorted({c for c, _, _ in ratings})
    products = sorted({p for _, p, _ in ratings})
    ci = {c: i for i, c in enumerate(customers)}
    pi = {p: len(customers) + i for i, p in enumerate(products)}
    a = np.zeros((len(ratings), len(customers) + len(products)))
    r = np.array([float(x) for _, _, x in ratings])
    for row, (c, p, _) in enumerate(ratings):
        a[row, ci[c]] = 1.0
        a[row, pi[p]] = 1.0
    mu = r.mean()
    x = np.linalg.solve(a.T @ a + 10.0 * np.eye(a.shape[1]), a.T @ (r - mu))
    got = {row["product_id"]: row for row in mining.reviewer_bias_adjusted_scores(spark, sf_small).collect()}
    assert set(got) == set(products)
    for p in products:
        assert abs(got[p]["quality"] - x[pi[p]]) < 1e-3
        assert abs(got[p]["score"] - (mu + x[pi[p]])) < 1e-3


def test_sentiment_model_separates_ratings(spark, sf_mid, tmp_path):
    scored = mining.review_sentiment_model(spark, sf_mid, model_dir=str(tmp_path / "model"))
    clean = cleaning.clean_reviews(read_reviews(spark, sf_mid))
    labels = models.labelled_reviews(clean).select("review_id", "review_date", "label").distinct()
    rows = scored.join(labels, ["review_id", "review_date"]).select("p_high", "label").collect()
    pos = [r["p_high"] for r in rows if r["label"] == 1.0]
    neg = [r["p_high"] for r in rows if r["label"] == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.75
    assert os.path.isdir(str(tmp_path / "model"))
    assert all(0.0 <= r["p_high"] <= 1.0 for r in rows)


def test_recommendations_beat_popularity(spark, sf_mid):
    recs = mining.product_recommendations(spark, sf_mid).collect()
    rows = _clean_sql(sf_mid, "SELECT customer_id, product_id, review_date FROM clean WHERE customer_id IS NOT NULL")
    import datetime as dt

    cut = dt.date(2016, 1, 1)
    seen, later, pop = defaultdict(set), defaultdict(set), Counter()
    for c, p, d in rows:
        if d < cut:
            seen[c].add(p)
            pop[p] += 1
        else:
            later[c].add(p)
    active = {c for c, s in seen.items() if len(s) >= 5}
    lists = defaultdict(list)
    for r in recs:
        lists[r["customer_id"]].append((r["rank"], r["product_id"]))
    assert set(lists) == active
    ranking = [p for p, _ in sorted(pop.items(), key=lambda kv: (-kv[1], kv[0]))]
    model_hits = base_hits = 0
    for c in active:
        picked = [p for _, p in sorted(lists[c])]
        assert [r for r, _ in sorted(lists[c])] == list(range(1, 11))
        assert len(set(picked)) == 10 and not set(picked) & seen[c]
        baseline = [p for p in ranking if p not in seen[c]][:10]
        model_hits += bool(set(picked) & later[c])
        base_hits += bool(set(baseline) & later[c])
    assert model_hits >= base_hits


def test_best_products_by_affinity_compare_few_pairs(spark):
    # Made-up factors in all directions, some products with equal ones and some reviewers with none.
    rng = np.random.default_rng(5)
    vf = rng.normal(size=(4000, 2)) * rng.pareto(2.0, size=(4000, 1))
    vf[100:140] = vf[100]
    uf = rng.normal(size=(300, 2))
    uf[:3] = 0
    depths = [8192 if i == 9 else 16 << i % 3 for i in range(300)]
    items = spark.createDataFrame(
        [(f"p{i:04}", v.tolist()) for i, v in enumerate(vf)], "product_id string, vf array<double>"
    )
    users = spark.createDataFrame(
        [(f"c{i}", d, u.tolist()) for i, (d, u) in enumerate(zip(depths, uf))],
        "customer_id string, depth int, uf array<double>",
    )
    got = defaultdict(set)
    for r in models.best_by_affinity(users, items, 2).select("customer_id", "product_id").collect():
        got[r.customer_id].add(int(r.product_id[1:]))
    for i in range(3, 300):
        best = np.lexsort((np.arange(4000), -(uf[i, 0] * vf[:, 0] + uf[i, 1] * vf[:, 1])))[:depths[i]]
        assert got[f"c{i}"] == set(best.tolist())
    _, reached = models.within_reach(users.where("depth = 16"), items, 2)
    assert reached.groupBy("cell", "depth").count().agg({"count": "max"}).first()[0] < 400


def test_components_of_a_long_chain_and_loops(spark):
    chain = [(k, k + 1) for k in range(1, 400)] + [(7, 7), (900, 901), (901, 900), (None, 3)]
    edges = spark.createDataFrame(chain, "a long, b long")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {**{k: 1 for k in range(2, 401)}, 901: 900}


def test_bias_scores_of_a_dense_community(spark):
    # Made-up ratings: 60 harsh and 60 kind customers each rate the same 60 of 120 products.
    rows = [
        (f"c{kind}{c}", f"p{kind}{p}", 1 + 3 * kind + (c + p) % 2)
        for kind in (0, 1) for c in range(60) for p in range(60)
    ]
    ratings = spark.createDataFrame(rows, "customer_id string, product_id string, star_rating int")
    got = {r.product_id: r.quality for r in models.bias_adjusted_scores(ratings).collect()}
    customers, products = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(customers) + len(products)))
    for k, (c, p, _) in enumerate(rows):
        a[k, customers.index(c)] = a[k, len(customers) + products.index(p)] = 1
    r = np.array([x[2] for x in rows], float)
    want = np.linalg.solve(a.T @ a + 10 * np.eye(a.shape[1]), a.T @ (r - r.mean()))[len(customers):]
    assert max(abs(got[p] - q) for p, q in zip(products, want)) < 1e-3


def test_sample_does_not_depend_on_the_folder(spark, sf_mid, tmp_path):
    read_reviews(spark, sf_mid).repartition(3).write.parquet(str(tmp_path / "review_records.parquet"))
    one, other = (
        sorted(map(tuple, mining.sample_reviews_by_rating(spark, d).collect()), key=str)
        for d in (sf_mid, str(tmp_path))
    )
    assert one == other and one


def test_complaint_words_match_reference_sql(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        found = mining.product_complaint_words(spark, data_dir)
        assert_same_rows(found, duck(data_dir), review_sql.PRODUCT_COMPLAINT_WORDS_SQL)


def test_reviews_that_share_only_common_words_are_rarely_compared(spark):
    # Made-up word sets: 16 words that all hold and 24 of their own, so any two are alike by a quarter.
    common = [f"common{i}" for i in range(16)]
    sets = [(n, " ".join(common + [f"own{n}x{i}" for i in range(24)])) for n in range(600)]
    copy = (600, sets[0][1].rsplit(" ", 1)[0] + " other")
    found = text_mining.candidate_sets(spark.createDataFrame([*sets, copy], "set_key long, words string"))
    pairs = {tuple(row) for row in found.collect()}
    assert (0, 600) in pairs
    assert len(pairs) < len(sets)


def test_products_without_enough_reviews_have_no_telling_words(spark):
    counts = [("few", 2, 7), ("enough", 4, 7), ("only low", 90, 0), ("only other", 0, 90)]
    reviews = spark.createDataFrame(counts, "product_id string, low_reviews long, other_reviews long")
    assert [r.product_id for r in text_mining.telling_products(reviews, 10.83).collect()] == ["enough"]
